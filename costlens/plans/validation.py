"""Validation of the raw inputs: row counts, exact repeats and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.checks import union_all

INPUT_TABLES = ["query_history", "access_history", "sessions", "login_history",
                "warehouse_metering_history", "rate_sheet_daily", "remaining_balance_daily",
                "catalog_tables", "catalog_schemata", "catalog_users", "catalog_warehouses", "error_codes"]


def duplicate_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, distinct rows, repeats, and NULL and repeated values of the first column.

    Rows are grouped by 96 bits of hashes over their first column and as many over all columns,
    so no values are shuffled; NULLs group together.
    """
    key = df.columns[0]
    # A hash skips NULLs, so the flags tell (1, NULL) from (NULL, 1).
    row = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    known = F.col(key).isNotNull()
    grouped = (df.select(F.when(known, F.xxhash64(key)).alias("_key"), F.when(known, F.hash(key)).alias("_key2"),
                         F.xxhash64(*row).alias("_row"), F.hash(*row).alias("_row2"))
               .groupBy("_key", "_key2", "_row", "_row2").agg(F.count(F.lit(1)).alias("_copies")))
    totals = grouped.agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                         F.sum(F.when(F.col("_key").isNull(), F.col("_copies")).otherwise(0)).alias("null_keys"))
    rep = (grouped.where(F.col("_key").isNotNull()).groupBy("_key", "_key2").count().where("count > 1")
           .agg(F.count(F.lit(1)).alias("repeated_keys")))
    return totals.crossJoin(rep).select(
        F.lit(table_name).alias("table_name"), F.col("row_count").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.lit(key).alias("key_column"), F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.col("repeated_keys").cast("long"))


def source_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_profile(df, name) for name, df in tables.items()])
