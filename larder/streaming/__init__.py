"""Structured Streaming jobs that keep the warehouse and its live monitors up to date."""
