"""Batch jobs that move data between the database, message topics and data lake layers."""
