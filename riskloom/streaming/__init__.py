"""Structured Streaming jobs that keep payment and application figures current."""
