"""Data sources and sinks: table directories, CSV files, topics and databases."""
