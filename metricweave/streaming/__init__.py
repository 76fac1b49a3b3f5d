"""Structured Streaming forms of the summer and the normalizer."""
