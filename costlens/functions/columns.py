"""Column expressions shared by the models.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a NULL part inside a surrogate key.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"
# Default text, number and time for missing dimension attributes.
NA = "N/A"
MISSING_TS = dt.datetime(1901, 1, 1, 0, 0, 0)

MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(*cols: str | Column) -> Column:
    """The values as text joined by '-', NULL as a fixed token: what a surrogate key hashes."""
    return F.concat_ws("-", *[F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols])


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values' key text."""
    return F.md5(key_text(*cols))


def blank_to_null(c: str | Column, trim: bool = False) -> Column:
    """NULL when the value is NULL or only spaces; optionally the trimmed value."""
    c = col(c)
    t = F.trim(c)
    return F.when(t != "", t if trim else c)


def first_non_blank(*cols: str | Column, default: str | None = NA, trim: bool = False) -> Column:
    """First value that is neither NULL nor blank, untrimmed unless ``trim``."""
    parts = [blank_to_null(c, trim) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def trimmed_or_na(c: str | Column) -> Column:
    """Value trimmed of spaces, NULL and blank as 'N/A'."""
    return F.coalesce(blank_to_null(c, trim=True), F.lit(NA))


def na(c: str | Column) -> Column:
    """NULL text becomes 'N/A'; blanks stay."""
    return F.coalesce(col(c), F.lit(NA))


def zero(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def missing_ts(c: str | Column) -> Column:
    """NULL time becomes 1901-01-01 00:00:00."""
    return F.coalesce(col(c), F.lit(MISSING_TS).cast(T.TimestampType()))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, 0 when b is 0, NULL when either side is NULL."""
    a, b = col(a), col(b)
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def date_key(c: str | Column) -> Column:
    """Eight-digit day key ``yyyyMMdd`` of a timestamp."""
    return F.date_format(col(c), "yyyyMMdd")


def epoch_micros(c: str | Column) -> Column:
    return F.unix_micros(col(c))


def hour_floor(c: str | Column) -> Column:
    return F.date_trunc("hour", col(c))


def add_millis(ts: str | Column, millis: Column) -> Column:
    return F.timestamp_add("MILLISECOND", millis, col(ts))


def split_object_name(name: str | Column) -> tuple[Column, Column, Column]:
    """Parts 1 to 3 of a dotted name, '' past the end, double quotes removed.

    A dot inside a quoted name also splits, as the warehouse's own split does.
    """
    name = col(name)
    return tuple(
        F.replace(F.split_part(name, F.lit("."), F.lit(i)), F.lit('"'), F.lit(""))
        for i in (1, 2, 3)
    )


def is_json_array(c: str | Column) -> Column:
    """True for text that parses as a JSON array (NULL stays NULL)."""
    return F.json_array_length(col(c)).isNotNull()


def json_text_field(c: str | Column, key: str) -> Column:
    """Text value of a top-level key of a JSON object; NULL when absent or malformed."""
    return F.get_json_object(col(c), f"$.{key}")


def fill_defaults(df, defaults: dict):
    """Replace NULL in the given columns by their defaults; blanks stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
