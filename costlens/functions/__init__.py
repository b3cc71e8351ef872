"""Column expressions: keys, defaults, time buckets and JSON parsing."""
