"""costlens: warehouse usage and cost analytics on Spark.

From a cloud data warehouse's query, access, login, session, catalog, metering
and billing logs, costlens builds a gap-filled daily price list, apportions
compute and cloud-services charges to single statements and the tables they
read, and maintains a star schema of eleven dimensions and one fact table with
incremental and streaming refresh and data checks.
"""
