"""Structured Streaming forms of the change-feed and snapshot jobs."""
