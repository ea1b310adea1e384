"""Structured Streaming jobs over the feed as files arrive."""
