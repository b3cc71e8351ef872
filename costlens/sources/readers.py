"""Typed reads of the usage logs.

Every input is read with its declared schema (see ``schemas``): column names are
folded to lower case, declared columns are cast to their declared type, extra
columns pass through, and a missing declared column stops the job with
``MissingColumnError`` before anything is written.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.sources import schemas


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Lower-case the column names, cast declared columns, keep extra columns last."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise MissingColumnError(f"{name}: column names collide after lower-casing")
    df = df.toDF(*lowered)
    missing = [f.name for f in schema.fields if f.name not in lowered]
    if missing:
        raise MissingColumnError(f"{name}: missing required column(s) {missing}")
    current = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if current[f.name] != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    declared = {f.name for f in schema.fields}
    cols += [F.col(c) for c in lowered if c not in declared]
    return df.select(*cols)


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet input and conform it to the declared schema of ``name``."""
    return conform(spark.read.parquet(path), schemas.DECLARED[name], name)


def empty_source(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.DECLARED[name])


def read_error_codes(spark: SparkSession, path: str) -> DataFrame:
    """Load the user-supplied error lookup as three text columns.

    A CSV file needs a header row; every value is read as text, so leading zeros
    in ``error_code`` survive.  Parquet exports are accepted as well.
    """
    if path.lower().endswith(".csv"):
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("enforceSchema", False).csv(path))
    else:
        df = spark.read.parquet(path)
    return conform(df, schemas.ERROR_CODES, "error_codes").select(
        *[f.name for f in schemas.ERROR_CODES.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path or URI names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


class UsageLog:
    """The raw inputs under one directory, read lazily with declared schemas.

    Each table is ``<base_dir>/<name>.parquet``.  Optional catalogs that are not
    present read as empty tables.  A DataFrame is built once per name and
    shared by every plan that uses this object, so one job reads each input once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = self.path(name)
            if name in schemas.OPTIONAL_INPUTS and not path_exists(self.spark, path):
                df = empty_source(self.spark, name)
            elif name == "error_codes":
                df = read_error_codes(self.spark, path)
            else:
                df = read_source(self.spark, path, name)
            self._cache[name] = df
        return self._cache[name]

    def replacing(self, **tables: DataFrame) -> "UsageLog":
        """The same log with some of its tables replaced."""
        other = UsageLog(self.spark, self.base_dir)
        other._cache = self._cache | tables
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.DECLARED:
            return self.table(name)
        raise AttributeError(name)


#: SQL views of the staging layer and the inputs that they show.
STAGING_VIEWS = {
    "access_history_vw": "access_history", "database_stage_vw": "catalog_databases", "errors_stage_vw": "error_codes",
    "login_history_stage_vw": "login_history", "rate_sheet_daily_stage_vw": "rate_sheet_daily",
    "remaining_balance_daily_stage_vw": "remaining_balance_daily",
    "replication_usage_history_stage_vw": "replication_usage_history", "roles_stage_vw": "catalog_roles",
    "schema_stage_vw": "catalog_schemata", "sessions_stage_vw": "sessions",
    "stage_storage_usage_history_stage_vw": "storage_usage_history", "table_stage_vw": "catalog_tables",
    "tags_stage_vw": "catalog_tags", "users_stage_vw": "catalog_users",
    "warehouse_metering_history_stage_vw": "warehouse_metering_history", "warehouse_stage_vw": "catalog_warehouses",
}


def register_views(log: UsageLog, names: list[str] | None = None) -> list[str]:
    """Expose the typed inputs to SQL as temporary views: under their own names and under those of the staging layer.

    ``names`` picks some of either kind. An optional input that is absent gives an empty view.
    """
    names = names or [*schemas.DECLARED, *STAGING_VIEWS]
    for n in names:
        log.table(STAGING_VIEWS.get(n, n)).createOrReplaceTempView(n)
    return names
