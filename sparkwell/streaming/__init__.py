"""Structured Streaming jobs over feeds that arrive as files."""
