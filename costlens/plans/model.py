"""The usage mart as a graph of lazily built DataFrames.

``UsageModel`` wires the models in dependency order: staging, price list,
costs, dimensions and the fact.  Each model is built at most once per object,
so a job that needs several of them plans each shared input once.  Nothing
here triggers a Spark action except reading the one scalar ``as_of``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costlens.plans import costs, dimensions, fact, params, rates, staging
from costlens.sources.readers import UsageLog


# The run's as_of, computed from the rate sheet once per session.  Keys carry the
# input files' modification times, so changed inputs are read again.
_MEMO: dict[tuple, object] = {}


def _stamp(log: UsageLog, name: str) -> tuple[str, int]:
    """(path, newest modification time of the input's files) via the Hadoop file system."""
    jvm = log.spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log.path(name))
    files = path.getFileSystem(log.spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    newest = 0
    while files.hasNext():
        newest = max(newest, files.next().getModificationTime())
    return log.path(name), newest


class UsageModel:
    def __init__(self, log: UsageLog, run: params.RunParams | None = None, account: str | None = None,
                 mark: dt.datetime = params.INITIAL_MARK):
        self.log = log
        self.account = account
        self.mark = mark if run is None else run.mark
        if run is not None:
            self.run = run

    @cached_property
    def run(self) -> params.RunParams:
        """The run's parameters; only models that need prices or audit times read the rate sheet for them."""
        acct = self.account or params.account_locator(self.spark)
        key = ("as_of", id(self.spark), acct, _stamp(self.log, "rate_sheet_daily"))
        if key not in _MEMO:
            _MEMO[key] = params.run_params_for(self.log.rate_sheet_daily, acct)
        return dataclasses.replace(_MEMO[key], mark=self.mark)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, account: str | None = None,
                 mark: dt.datetime = params.INITIAL_MARK) -> "UsageModel":
        params.ensure_utc(spark)
        return cls(UsageLog(spark, base_dir), account=account, mark=mark)

    @property
    def spark(self) -> SparkSession:
        return self.log.spark

    @cached_property
    def staged(self) -> staging.Staged:
        return staging.Staged(self.log.query_history, self.log.access_history, self.mark)

    @property
    def staged_queries(self) -> DataFrame:
        return self.staged.queries

    @property
    def staged_access(self) -> DataFrame:
        return self.staged.access

    @property
    def accessed_objects(self) -> DataFrame:
        return self.staged.objects

    @cached_property
    def daily_rates(self) -> DataFrame:
        """The price list, computed once and kept in the checkpoint folder where the session names one."""
        prices = rates.daily_rates(self.log.rate_sheet_daily, self.log.remaining_balance_daily,
                                   self.run.account_locator, self.run.as_of)
        folder, context = params.checkpoint_dir(self.spark), self.spark.sparkContext
        if folder and not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return prices.checkpoint() if context.getCheckpointDir() else prices

    @cached_property
    def metering(self) -> DataFrame:
        return costs.account_metering(self.log.warehouse_metering_history, self.run.account_locator)

    @cached_property
    def cost_per_query(self) -> DataFrame:
        return costs.cost_per_query(self.staged_queries, self.metering, self.daily_rates)

    @cached_property
    def query_hour_slices(self) -> DataFrame:
        return costs.query_hour_slices(self.staged_queries)

    # Dimensions ---------------------------------------------------------
    @cached_property
    def dims(self) -> dimensions.Dimensions:
        return dimensions.Dimensions(self.log, self.staged, self.run.run_ts)

    # Fact ---------------------------------------------------------------
    def fact(self, corrected: bool) -> DataFrame:
        if corrected:
            return self.fact_corrected
        return self.fact_original

    @cached_property
    def fact_original(self) -> DataFrame:
        return fact.fact_usage_metrics(self.staged_queries, self.accessed_objects,
                                       self.log.sessions, self.cost_per_query,
                                       self.run.run_ts, corrected=False)

    @cached_property
    def fact_corrected(self) -> DataFrame:
        return fact.fact_usage_metrics(self.staged_queries, self.accessed_objects,
                                       self.log.sessions, self.cost_per_query,
                                       self.run.run_ts, corrected=True,
                                       dim_table=self.dims.table)
