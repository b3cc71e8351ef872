"""Interval operators: cut time intervals at clock-hour boundaries.

A range join of intervals against an hour spine plans as a nested-loop join in
Spark.  Instead each interval is exploded into the hours it touches with
``sequence`` over hour indexes, which is a narrow, per-row operation: the work
is proportional to the number of slices and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import MICROS_PER_HOUR


def hour_slices(df: DataFrame, start: str, end: str, hour_col: str = "hour_start",
                ms_col: str = "slice_ms", first_hour: Column | None = None,
                end_hour: Column | None = None) -> DataFrame:
    """One row per clock hour ``h`` with ``trunc_hour(start) <= h < end``.

    ``slice_ms`` is ``min(end, h + 1h) - max(start, h)`` in milliseconds,
    floored at 0.  An interval ending exactly on the hour gets no slice for
    that hour; a zero-length interval inside an hour gets one 0 ms slice.
    Rows with a NULL bound give no slices.  ``first_hour``/``end_hour``
    optionally clip the hours to a horizon ``[first_hour, end_hour)``.
    """
    s_us = F.unix_micros(F.col(start))
    e_us = F.unix_micros(F.col(end))
    first = F.floor(s_us / F.lit(MICROS_PER_HOUR)).cast("long")
    last = F.floor((e_us - F.lit(1)) / F.lit(MICROS_PER_HOUR)).cast("long")
    if first_hour is not None:
        first = F.greatest(first, F.floor(F.unix_micros(first_hour) / F.lit(MICROS_PER_HOUR)).cast("long"))
    if end_hour is not None:
        last = F.least(last, (F.floor(F.unix_micros(end_hour) / F.lit(MICROS_PER_HOUR)) - 1).cast("long"))
    hours = F.when(last >= first, F.sequence(first, last))
    out = df.withColumn("_h", F.explode(hours))
    h_us = F.col("_h") * F.lit(MICROS_PER_HOUR)
    lo = F.greatest(s_us, h_us)
    hi = F.least(e_us, h_us + F.lit(MICROS_PER_HOUR))
    # Whole milliseconds of each bound, as the logs are kept to the millisecond.
    ms = F.floor(hi / 1000) - F.floor(lo / 1000)
    return (out.withColumn(hour_col, F.timestamp_micros(h_us))
               .withColumn(ms_col, F.greatest(ms, F.lit(0)).cast("long"))
               .drop("_h"))


def share_of_group(df: DataFrame, weight: str, keys: list[str], name: str = "share",
                   total_name: str = "_total") -> DataFrame:
    """Each row's share of the weight total of its group; 0 when the total is 0.

    The totals are computed with a partial (map-side) aggregate and joined back,
    so a very large group never has to sit in one window buffer.
    """
    renamed = [f"_g{i}" for i in range(len(keys))]
    totals = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.sum(weight).alias(total_name))
    # NULL keys form a group of their own, as in GROUP BY.
    cond = [df[k].eqNullSafe(totals[r]) for k, r in zip(keys, renamed)]
    return (df.join(totals, cond)
              .withColumn(name, F.when(F.col(total_name) == 0, F.lit(0.0))
                          .otherwise(F.col(weight) / F.col(total_name)))
              .drop(total_name, *renamed))


def date_spine(spark, as_of, days: int = 1095) -> DataFrame:
    """One row per day: the ``days`` days ending on ``as_of``, distributed by ``spark.range``."""
    return spark.range(days).select(F.date_sub(F.lit(as_of), F.col("id").cast("int")).alias("date"))


def hour_spine(spark, as_of, hours: int = 17520) -> DataFrame:
    """(hour_start, hour_end) rows; the last hour starts at 23:00 on ``as_of``."""
    end_us = F.unix_micros(F.date_add(F.lit(as_of), 1).cast("timestamp"))
    start = F.timestamp_micros(end_us - (F.col("id") + 1) * F.lit(MICROS_PER_HOUR))
    return spark.range(hours).select(start.alias("hour_start"),
                                     F.timestamp_add("HOUR", F.lit(1), start).alias("hour_end"))
