"""Structured Streaming jobs that incrementally update tables as applications and orders arrive."""
