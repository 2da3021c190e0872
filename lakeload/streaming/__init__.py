"""Structured Streaming jobs over landed lines and job status messages."""
