"""Readers of the input tables and CSV readings, always with declared schemas."""
