"""Structured Streaming refresh of the mart and streaming reports."""
