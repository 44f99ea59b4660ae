"""Structured Streaming jobs over arriving user ratings."""
