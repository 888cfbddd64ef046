"""Structured Streaming jobs that keep stored tables up to date, batch by batch."""
