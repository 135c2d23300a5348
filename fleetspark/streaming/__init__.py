"""Structured Streaming intake of the request log."""
