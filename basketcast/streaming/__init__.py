"""Structured Streaming jobs, with their file sources and sinks."""
