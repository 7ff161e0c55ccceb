"""Structured Streaming jobs over landed files and the order event feed."""
