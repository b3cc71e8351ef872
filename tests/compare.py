"""Compare a Spark result with a DuckDB query over the same Parquet inputs."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        v = v.tolist()
        return tuple(v) if isinstance(v, list) else v
    if isinstance(v, list):
        return tuple(v)
    if type(v).__name__ == "NaTType":
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def k(v):
        if isinstance(v, bool):
            return str(v)
        if isinstance(v, (int, float)):
            return f"{float(v):.4e}"
        return str(v)
    return tuple((v is None, k(v)) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "replace") and hasattr(b, "replace") and type(a).__name__ == "datetime":
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-6, abs_: float = 1e-9) -> None:
    columns = columns or spark_df.columns
    left = spark_df.select(*columns).toPandas()
    a = sorted(rows_of(left, columns), key=_key)
    b = sorted(rows_of(duck_df, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def rows_shuffled(df, metric: str = "shuffleRecordsWritten") -> int:
    """Rows that went through the shuffles of a DataFrame that was collected, or the sum of another metric of shuffles."""
    def count(plan) -> int:
        kind, written = plan.getClass().getSimpleName(), plan.metrics().get(metric)
        if kind == "AdaptiveSparkPlanExec":
            inner = [plan.executedPlan()]
        elif kind.endswith("QueryStageExec"):
            inner = [plan.plan()]
        else:
            inner = [plan.children().apply(i) for i in range(plan.children().size())]
        return (written.get().value() if written.isDefined() else 0) + sum(map(count, inner))
    return count(df._jdf.queryExecution().executedPlan())
