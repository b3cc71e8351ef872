"""Operators for preparing language-model training text: scans, filters, duplicates, tokens, shards."""
