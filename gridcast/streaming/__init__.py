"""Structured Streaming versions of the feed cleaning and monitoring jobs."""
