"""Structured Streaming jobs over post and raw-message streams."""
