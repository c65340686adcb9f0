"""Structured Streaming stages, sinks and runners."""
