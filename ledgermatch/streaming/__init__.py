"""Structured Streaming: matching bank lines as they arrive."""
