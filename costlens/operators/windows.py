"""Window operators: newest version per key, gap filling, latest flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc_nulls_first(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_first()


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order_col: str,
                   tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """Keep the newest row per key: ``order_col`` descending with NULL first, then
    the tie-break columns descending.

    Catalyst plans this as a ``WindowGroupLimit`` before the shuffle, so each
    task keeps only its own newest row per key and the exchange moves one row
    per key and task.
    """
    order = [_desc_nulls_first(order_col)] + [
        (F.col(t) if isinstance(t, str) else t).desc_nulls_last() for t in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def first_per_key(df: DataFrame, keys: Sequence[str | Column],
                  order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in an explicit ordering."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def fill_gaps(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: str) -> DataFrame:
    """Each column becomes its own value, else the nearest earlier non-NULL value,
    else the nearest later one, within ``keys`` ordered by ``order``."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    return df.withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(before),
                      F.first(c, ignorenulls=True).over(after))
        for c in cols
    })


def flag_latest(df: DataFrame, keys: Sequence[str], order_col: str, name: str) -> DataFrame:
    """Mark the newest row per key without dropping others."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn(name, F.row_number().over(w) == 1)
