"""Structured Streaming forms of the progress markers and the freshness monitor."""
