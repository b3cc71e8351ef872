"""Cost per statement, apportioned from hourly metering and daily prices.

Compute: each warehouse statement is cut into the clock hours it executed in.
The compute credits metered for a warehouse-hour are shared among the
statements of that hour in proportion to their milliseconds, so idle time in
an hour is charged to the statements that ran in it and an hour without any
statement is charged to nobody.  Each slice is priced at the compute price of
the statement's start date, else the latest compute price.

Cloud services: per day, only the credits above 10% of compute credits are
billed.  They are shared among all statements of the day by their own cloud
services credits and priced at the cloud-services price of the day.

Shuffles: slice totals per warehouse-hour are aggregated from the narrow time
columns and joined back, so no task holds all statements of an hour; the sum
per statement is one more shuffle on ``query_id``.  Price lists and daily
credits have one row per day and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions import columns as C
from costlens.operators.intervals import hour_slices, share_of_group
from costlens.plans.rates import price_lookup

# Waiting and preparation times that pass before a statement executes.
PRE_EXECUTION_TIMES = ["queued_overload_time", "queued_provisioning_time", "queued_repair_time",
                       "compilation_time", "list_external_files_time"]
CLOUD_SERVICES_ALLOWANCE = 0.1
CREDITS_SUM = T.DecimalType(38, 10)


def with_execution_start(staged: DataFrame) -> DataFrame:
    """Adds ``execution_start_time`` (start plus waits, NULL as 0) and ``ran_on_warehouse``."""
    wait = sum((F.coalesce(F.col(c), F.lit(0)) for c in PRE_EXECUTION_TIMES[1:]),
               F.coalesce(F.col(PRE_EXECUTION_TIMES[0]), F.lit(0)))
    return staged.withColumns({
        "execution_start_time": C.add_millis("start_time", wait),
        "ran_on_warehouse": F.col("warehouse_size").isNotNull(),
    })


def account_metering(metering: DataFrame, account_locator: str) -> DataFrame:
    """One account's metered hours, exact repeats once."""
    return (metering.where(F.col("account_locator") == F.lit(account_locator))
            .dropDuplicates(["account_locator", "start_time", "warehouse_id"]))


def query_hour_slices(staged: DataFrame, with_share: bool = True) -> DataFrame:
    """One row per staged warehouse statement and clock hour it executed in."""
    wq = (with_execution_start(staged).where("ran_on_warehouse")
          .select("query_id", "warehouse_id", "start_time", "execution_start_time", "end_time"))
    slices = hour_slices(wq, "execution_start_time", "end_time")
    if with_share:
        slices = share_of_group(slices, "slice_ms", ["warehouse_id", "hour_start"])
    return slices


def daily_billable_cloud_services(metering: DataFrame) -> DataFrame:
    """Per UTC day: compute and cloud-services credits and the billable excess."""
    daily = (metering.groupBy(F.to_date("start_time").alias("date"))
             .agg(F.sum("credits_used_compute").alias("compute_credits"),
                  F.coalesce(F.sum("credits_used_cloud_services"), F.lit(0))
                  .alias("cloud_services_credits")))
    excess = F.col("cloud_services_credits") - F.lit(CLOUD_SERVICES_ALLOWANCE).cast("decimal(2,1)") * F.col("compute_credits")
    return daily.select(
        "date",
        F.col("compute_credits").cast(CREDITS_SUM).alias("compute_credits"),
        F.col("cloud_services_credits").cast(CREDITS_SUM).alias("cloud_services_credits"),
        F.greatest(excess, F.lit(0)).cast(CREDITS_SUM).alias("billable_credits"),
    )


def _priced(df: DataFrame, daily: DataFrame, latest: DataFrame, date_col: Column) -> DataFrame:
    """Attach the day's price, falling back to the latest price (and its currency)."""
    return (df.join(F.broadcast(daily), date_col == daily["date"], "left").drop(daily["date"])
              .crossJoin(F.broadcast(latest))
              .withColumn("price", F.coalesce("rate", "latest_rate"))
              .withColumn("price_currency", F.coalesce("rate_currency", "latest_currency"))
              .drop("rate", "latest_rate", "rate_currency", "latest_currency"))


def cost_per_query(staged: DataFrame, metering: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute and cloud-services cost per staged statement.

    ``metering`` must already be restricted to the account (``account_metering``).
    Warehouse statements without a metered slice and statements whose start
    date has no metering get no row.

    Warehouse statements are exploded into hour slices, other statements keep
    one row without an hour.  Slice totals per warehouse-hour combine before
    their shuffle and join the metering first; the slices then join that short
    table, which adaptive execution broadcasts or, for a busy warehouse, splits.
    """
    q = with_execution_start(staged).select(
        "query_id", "warehouse_id", "start_time", "end_time", "execution_start_time",
        F.col("credits_used_cloud_services").cast("double").alias("own_cs"), "ran_on_warehouse")
    s_us = F.unix_micros("execution_start_time")
    e_us = F.unix_micros("end_time")
    first = F.floor(s_us / F.lit(C.MICROS_PER_HOUR)).cast("long")
    last = F.floor((e_us - F.lit(1)) / F.lit(C.MICROS_PER_HOUR)).cast("long")
    hours = F.when(F.col("ran_on_warehouse") & (last >= first), F.sequence(first, last))
    rows = q.withColumn("_h", F.explode_outer(hours))
    h_us = F.col("_h") * F.lit(C.MICROS_PER_HOUR)
    ms = (F.floor(F.least(e_us, h_us + F.lit(C.MICROS_PER_HOUR)) / 1000)
          - F.floor(F.greatest(s_us, h_us) / 1000))
    rows = rows.withColumns({
        "hour_start": F.timestamp_micros(h_us),
        "slice_ms": F.greatest(ms, F.lit(0)),
    })
    hour_ms = (rows.where(F.col("_h").isNotNull()).groupBy("warehouse_id", "hour_start")
               .agg(F.sum("slice_ms").alias("_hour_ms")))
    m = metering.select("warehouse_id", F.col("start_time").alias("hour_start"),
                        F.col("credits_used_compute").cast("double").alias("_credits"))
    rows = rows.join(m.join(hour_ms, ["warehouse_id", "hour_start"]), ["warehouse_id", "hour_start"], "left")
    daily, latest = price_lookup(rates, "COMPUTE", "compute")
    rows = _priced(rows, daily, latest, F.to_date(rows["start_time"]))
    share = F.when(F.col("_hour_ms") == 0, F.lit(0.0)).otherwise(F.col("slice_ms") / F.col("_hour_ms"))
    per_query = (rows.withColumn("_slice_cost", F.col("_credits") * share * F.col("price"))
                 .groupBy("query_id")
                 .agg(F.first("start_time").alias("start_time"), F.first("end_time").alias("end_time"),
                      F.first("execution_start_time").alias("execution_start_time"),
                      F.first("own_cs").alias("own_cs"), F.first("ran_on_warehouse").alias("ran_on_warehouse"),
                      F.sum("_slice_cost").alias("_compute"), F.count("_credits").alias("_metered")))
    per_query = (per_query.where(~F.col("ran_on_warehouse") | (F.col("_metered") > 0))
                 .withColumn("compute_cost", F.when(F.col("ran_on_warehouse"), F.col("_compute"))
                             .otherwise(F.lit(0.0))))
    # One row per metered day: bounded by the length of the metering history.
    days = daily_billable_cloud_services(metering).select(
        F.col("date").alias("cs_date"),
        F.col("cloud_services_credits").cast("double").alias("day_cs"),
        F.col("billable_credits").cast("double").alias("day_billable"))
    joined = per_query.join(F.broadcast(days), F.to_date(per_query["start_time"]) == days["cs_date"])
    daily, latest = price_lookup(rates, "COMPUTE", "cloud services")
    priced = _priced(joined, daily, latest, F.col("cs_date"))
    cs_cost = C.safe_divide("own_cs", "day_cs") * F.col("day_billable") * F.col("price")
    return (priced.withColumn("cloud_services_cost", cs_cost)
            .select("query_id", "start_time", "end_time", "execution_start_time",
                    F.col("compute_cost").cast("double").alias("compute_cost"),
                    F.col("cloud_services_cost").cast("double").alias("cloud_services_cost"),
                    (F.col("compute_cost") + F.col("cloud_services_cost")).cast("double").alias("query_cost"),
                    F.col("price_currency").alias("currency"), "ran_on_warehouse"))


def attributed_credits_per_hour(staged: DataFrame, metering: DataFrame) -> DataFrame:
    """Per metered warehouse-hour: metered compute credits and the part shared out."""
    slices = query_hour_slices(staged, with_share=False)
    per_hour = slices.groupBy("warehouse_id", "hour_start").agg(F.sum("slice_ms").alias("hour_ms"))
    m = metering.select("warehouse_id", "warehouse_name", F.col("start_time").alias("hour_start"),
                        "credits_used_compute", "credits_used_cloud_services")
    return (m.join(per_hour, ["warehouse_id", "hour_start"], "left")
            .withColumn("attributed", F.when(F.col("hour_ms") > 0, F.col("credits_used_compute").cast("double"))
                        .otherwise(F.lit(0.0))))
