"""Run parameters of a mart build: account, price horizon end, run time, mark.

The price list ends on ``as_of`` (by default the account's last published
price date) and the audit time ``run_ts`` is midnight UTC of the day after it,
so results depend only on the data, never on the wall clock.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The initial load mark: everything after it is new.
INITIAL_MARK = dt.datetime(1901, 1, 1, 0, 0, 0)
# The account whose prices and metering are costed, unless configured otherwise
# with the session setting ``costlens.account_locator``.
DEFAULT_ACCOUNT_LOCATOR = "QK48213"


@dataclasses.dataclass(frozen=True)
class RunParams:
    account_locator: str
    as_of: dt.date
    run_ts: dt.datetime
    mark: dt.datetime = INITIAL_MARK


def ensure_utc(spark: SparkSession) -> None:
    """Dates and hours of the logs are UTC; pin the session zone accordingly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def account_locator(spark: SparkSession) -> str:
    return spark.conf.get("costlens.account_locator", DEFAULT_ACCOUNT_LOCATOR)


def last_rate_date(rate_sheet: DataFrame, account: str) -> dt.date:
    """The account's newest published price date (one scalar back to Python)."""
    row = rate_sheet.where(F.col("account_locator") == account).agg(F.max("date")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no published price for account {account}")
    return row[0]


def run_params_for(rate_sheet: DataFrame, account: str,
                   mark: dt.datetime = INITIAL_MARK) -> RunParams:
    as_of = last_rate_date(rate_sheet, account)
    run_ts = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    return RunParams(account, as_of, run_ts, mark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()
