"""Structured Streaming jobs that incrementally update tables while a crawl is running."""
