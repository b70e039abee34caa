"""Structured Streaming jobs over arriving ratings and raw rating lines."""
