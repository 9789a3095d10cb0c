"""Structured Streaming jobs over the raw tracker messages."""
