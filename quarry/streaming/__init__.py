"""Structured Streaming jobs over the crawl and rating logs."""
