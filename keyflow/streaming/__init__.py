"""Continuous jobs over topic logs with Structured Streaming, and their stored tables."""
