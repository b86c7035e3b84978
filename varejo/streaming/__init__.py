"""Continuous parsing of delivery text lines with Structured Streaming."""
