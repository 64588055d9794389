"""Structured Streaming feeds: order extracts and rate-service answers."""
