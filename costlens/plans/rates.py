"""The daily price list: gap-filled, overage-aware price per day and usage type.

The rate sheet has gaps (days and single prices missing) and publishes overage
prices next to regular ones.  For one account this builds a grid of every day
and usage type, keeps only days with a known balance, fills each price from the
nearest earlier day (else the nearest later one), and keeps per day the price
whose kind matches the contract state: the overage price while the balance is
negative, the regular price otherwise.

All inputs here are bounded by the horizon (days × usage types), so the whole
price list is a few thousand rows; joins against it are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.operators.windows import fill_gaps

OVERAGE_PREFIX = "overage-"
RATE_TYPE = T.DecimalType(12, 2)


def total_balance(balances: DataFrame) -> Column:
    return (F.col("free_usage_balance") + F.col("capacity_balance")
            + F.col("on_demand_consumption_balance") + F.col("rollover_balance"))


def balance_state(balances: DataFrame) -> DataFrame:
    """One row per day: the total balance and whether the contract is in overage.

    A NULL balance part leaves the total NULL and the day regular.
    """
    return (balances.dropDuplicates(["contract_number", "currency", "date"])
            .groupBy("date")
            .agg(F.sum(total_balance(balances)).alias("remaining_balance"),
                 F.max(F.coalesce(total_balance(balances) < 0, F.lit(False))).alias("in_overage")))


def daily_rates(rate_sheet: DataFrame, balances: DataFrame, account_locator: str,
                as_of: dt.date | None = None, horizon_days: int = 1095) -> DataFrame:
    """Price per day, service type and base usage type for one account."""
    one = rate_sheet.where(F.col("account_locator") == F.lit(account_locator))
    return rates_by_account(one, balances, as_of, horizon_days).drop("account_locator")


def rates_by_account(rate_sheet: DataFrame, balances: DataFrame, as_of: dt.date | None = None,
                     horizon_days: int = 1095) -> DataFrame:
    """The price list of every account, each worked out from the account's own rates.

    ``as_of`` ends all lists; by default each ends on the account's last rate date.
    """
    sheet = (rate_sheet
             .select("account_locator", "date", "usage_type", "currency",
                     F.col("effective_rate").cast(RATE_TYPE).alias("effective_rate"),
                     "service_type")
             .dropDuplicates(["account_locator", "date", "usage_type"]))
    ranges = sheet.groupBy("account_locator", "currency").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    if as_of is not None:
        end = F.lit(as_of)
    else:
        end = F.max("d1").over(Window.partitionBy("account_locator"))
    ranges = ranges.withColumn("_end", end).withColumn(
        "d0", F.greatest("d0", F.date_sub(F.col("_end"), horizon_days - 1))).withColumn(
        "d1", F.least("d1", F.col("_end")))
    usage_types = sheet.select("account_locator", "usage_type").distinct()
    grid = (ranges.join(usage_types, "account_locator")
            .withColumn("date", F.explode(F.when(F.col("d1") >= F.col("d0"),
                                                 F.sequence("d0", "d1"))))
            .select("account_locator", "date", "usage_type", "currency"))
    state = balance_state(balances)
    filled = fill_gaps(
        grid.join(F.broadcast(state), "date")
            .join(sheet.drop("currency"), ["account_locator", "date", "usage_type"], "left"),
        ["service_type", "effective_rate"], ["account_locator", "currency", "usage_type"], "date")
    is_overage_rate = F.col("usage_type").startswith(OVERAGE_PREFIX)
    ranked = filled.withColumns({
        "is_overage_rate": is_overage_rate,
        "base_usage_type": F.replace(F.col("usage_type"), F.lit(OVERAGE_PREFIX), F.lit("")),
    }).withColumn("rate_priority",
                  F.when(F.col("is_overage_rate") == F.col("in_overage"), 1).otherwise(0))
    pick = Window.partitionBy("account_locator", "date", "service_type", "base_usage_type").orderBy(
        F.col("rate_priority").desc(), F.col("is_overage_rate").asc(),
        F.col("currency").asc(), F.col("effective_rate").asc())
    kept = ranked.withColumn("_rn", F.row_number().over(pick)).where("_rn = 1")
    latest = Window.partitionBy("account_locator", "service_type", "base_usage_type").orderBy(F.col("date").desc())
    return kept.select(
        "account_locator", "date", "currency", F.col("base_usage_type").alias("usage_type"), "service_type",
        "effective_rate", "is_overage_rate",
        (F.row_number().over(latest) == 1).alias("is_latest_rate"),
    )


def price_lookup(rates: DataFrame, service_type: str, usage_type: str) -> tuple[DataFrame, DataFrame]:
    """(daily, latest) prices of one service and usage type.

    ``daily`` has one row per date; ``latest`` the single newest row.  Both are
    bounded by the price horizon, so callers broadcast them.
    """
    r = rates.where((F.col("service_type") == service_type) & (F.col("usage_type") == usage_type))
    daily = r.select("date", F.col("effective_rate").cast("double").alias("rate"),
                     F.col("currency").alias("rate_currency"))
    latest = r.where("is_latest_rate").select(
        F.col("effective_rate").cast("double").alias("latest_rate"),
        F.col("currency").alias("latest_currency"))
    return daily, latest
