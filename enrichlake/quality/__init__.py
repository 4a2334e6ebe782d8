"""Data quality checks for rows that are malformed, duplicated or dropped before aggregation."""
