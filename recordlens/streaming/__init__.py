"""Structured Streaming jobs over delivered record lines."""
