"""Structured Streaming jobs over replayable file streams."""
