"""Structured Streaming jobs over arriving order-drop files."""
