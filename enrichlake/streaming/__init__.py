"""Structured Streaming jobs. Each resumes from its checkpoint and handles batch retries safely."""
