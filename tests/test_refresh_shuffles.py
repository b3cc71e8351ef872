"""Refreshes shuffle, read and store no more of the wide rows than they need."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
from costlens.plans import staging as ST
from costlens.streaming import streams

RUN = dt.datetime(2025, 2, 1)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_repeated_statements_go_after_the_join(spark, sf001):
    q, a = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("query_history", "access_history"))
    text = plan(ST.stage_queries(q, a))
    assert text.rindex("Aggregate") < text.index("Join")


def test_arrived_statements_are_not_shuffled(spark, sf001):
    q = spark.read.parquet(f"{sf001}/query_history.parquet")
    assert "Exchange" not in plan(streams.with_pending(q, q))
