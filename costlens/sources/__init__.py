"""Typed readers of the usage logs and the table sinks of the mart."""
