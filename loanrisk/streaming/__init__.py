"""Structured Streaming jobs over servicing rows, deliveries and applications."""
