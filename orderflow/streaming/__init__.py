"""Structured Streaming jobs over raw change rows arriving as files."""
