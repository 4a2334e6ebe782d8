"""Feature tables for the medal models."""
