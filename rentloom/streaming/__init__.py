"""Structured Streaming building blocks for listings that arrive as files."""
