"""Table writes: partition restatement and the warehouse listing.

Paths are always passed in by the caller.  Writes go through Spark's Parquet
writer, whose commit protocol makes a failed or lost task invisible: a table
either holds the old files or the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The columns an exported warehouse listing keeps, in listing order.
WAREHOUSE_LISTING_COLUMNS = [
    "name", "state", "type", "size", "min_cluster_count", "max_cluster_count",
    "started_clusters", "running", "queued", "is_default", "is_current", "auto_suspend",
    "auto_resume", "available", "provisioning", "quiescing", "other", "created_on",
    "resumed_on", "updated_on", "owner", "comment", "enable_query_acceleration",
    "query_acceleration_max_scale_factor", "resource_monitor", "actives", "pendings",
    "failed", "suspended", "uuid", "scaling_policy",
]


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; the others stay as they are."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def warehouse_snapshot(listing: DataFrame) -> DataFrame:
    """Keep the listing columns (those present) and rename ``name`` to ``warehouse_name``."""
    present = [c for c in WAREHOUSE_LISTING_COLUMNS if c in listing.columns]
    return listing.select(*present).withColumnRenamed("name", "warehouse_name")
