"""Structured Streaming jobs over the event log and crawl responses."""
