"""Structured Streaming jobs that incrementally update stored tables as scraped data arrives."""
