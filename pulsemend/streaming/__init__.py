"""Structured Streaming jobs. Each takes a stream and paths, and returns the started query."""
