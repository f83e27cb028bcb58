"""Structured Streaming jobs that incrementally update results as ratings and requests arrive."""
