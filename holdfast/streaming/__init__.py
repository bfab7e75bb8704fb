"""Structured Streaming jobs that score requests and uploads as they arrive."""
