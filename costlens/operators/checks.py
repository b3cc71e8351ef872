"""Data checks as DataFrames: NULL counts, repeated values, orphan keys.

Each check is a distributed aggregate that returns only counts or the
offending values, so a check over a large table never brings rows to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, model: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``(model, column_name, null_rows)``, from one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_rows)").select(
        F.lit(model).alias("model"), "column_name", F.col("null_rows").cast("long"))


def repeated_values(df: DataFrame, model: str, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their count."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1")
            .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value",
                    "occurrences"))


def orphans(fact: DataFrame, key: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Fact rows whose ``key`` finds no ``dim_col`` value (NULL keys are orphans)."""
    targets = dim.select(F.col(dim_col).alias("_target")).distinct()
    return fact.select(F.col(key).alias("_key")).join(
        targets, F.col("_key") == F.col("_target"), "left_anti")


def orphan_summary(fact: DataFrame, key: str, dim: DataFrame, dim_col: str) -> DataFrame:
    return orphans(fact, key, dim, dim_col).agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_key").alias("orphan_keys"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
