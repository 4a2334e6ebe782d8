"""Streaming enrichment, a medallion data lake and medal models for sports results, on PySpark."""
