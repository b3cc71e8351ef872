"""Reusable DataFrame operators: windows, interval slicing, upsert, checks, graphs."""
