"""Folders on shared storage for tables that an operator writes between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path under spark.checkpoint.dir, or under the warehouse folder where that is unset.

    Both are shared by all executors on a cluster. Nothing is deleted: results read these tables.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table and read it back: the lineage ends there and lost executors cost no rework."""
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
