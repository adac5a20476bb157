"""Structured Streaming jobs that consume message streams from ``sources.topics``."""
