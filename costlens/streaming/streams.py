"""Structured Streaming jobs: mart refresh from arriving log files, and live reports.

All streams read Parquet files with the declared schema, checkpoint their
progress, and run with ``trigger(availableNow=True)`` by default (process what
has arrived, then stop), so a stopped stream restarted from its checkpoint
resumes with the next unprocessed file.

Late rows are never dropped: the reports keep their aggregation state without
a watermark (``complete`` output, rewritten to the sink on every batch), and
the mart refresh decides what is new by ``query_id`` rather than by a time mark.
Repeated ids are removed with streaming ``dropDuplicates``, whose state holds
every id seen; the reports therefore keep their state in RocksDB, on disk.
"""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlens.functions import columns as C
from costlens.plans import mart as M
from costlens.plans.activity import FAILED_STATUSES
from costlens.plans.params import RunParams
from costlens.sources import schemas
from costlens.sources.readers import UsageLog

# State partitions of a report stream on a cluster that starts with few cores.
LEAST_STATE_PARTITIONS = 8


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schemas.DECLARED[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source_dir)


def _start(df: DataFrame, checkpoint: str, fn, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def login_failure_windows(logins: DataFrame, minutes: int = 10) -> DataFrame:
    """Failed logins per upper-cased user in tumbling event-time windows (stream or batch)."""
    failed = logins.where(F.col("is_success") == "NO").dropDuplicates(["event_id"])
    return (failed.groupBy(F.window("event_timestamp", f"{minutes} minutes").alias("w"),
                           F.upper("user_name").alias("user_name"))
            .agg(F.count(F.lit(1)).alias("failures"), F.collect_set("client_ip").alias("_ips"))
            .select(F.col("w.start").alias("window_start"), "user_name", F.col("failures").cast("long"),
                    F.size("_ips").cast("long").alias("distinct_ips")))


def hourly_warehouse_load(queries: DataFrame) -> DataFrame:
    """Statements, failures, bytes and elapsed time per warehouse and hour (stream or batch)."""
    q = queries.dropDuplicates(["query_id"])
    return (q.groupBy(C.na("warehouse_name").alias("warehouse_name"),
                      F.date_trunc("hour", "start_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("query_count"),
                 F.count_if(F.col("execution_status").isin(FAILED_STATUSES)).alias("failed_count"),
                 F.sum("bytes_scanned").cast("long").alias("bytes_scanned"),
                 F.sum("total_elapsed_time").cast("long").alias("elapsed_ms")))


@contextlib.contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings of a stream's state while it starts for the first time; a restart keeps those of its checkpoint.

    Every batch opens and saves one store per partition and stateful step, however few rows it holds, so there are
    about as many partitions as cores.
    """
    partitions = "spark.sql.shuffle.partitions"
    cores = max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    settings = {
        partitions: str(min(int(spark.conf.get(partitions)), cores)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_report_stream(spark: SparkSession, source_dir: str, name: str, report, sink_dir: str,
                      checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Run a streaming report over the files that have arrived; return the sink."""
    with _state_settings(spark):
        q = _start(report(read_stream(spark, source_dir, name, max_files)), checkpoint,
                   _overwrite(sink_dir), output_mode="complete")
    q.awaitTermination()
    return spark.read.parquet(sink_dir)


def with_pending(pending: DataFrame, new: DataFrame) -> DataFrame:
    """New statements and those that wait for an access record. Repeats go when they are staged, so nothing is shuffled."""
    return pending.unionByName(new).where(F.col("end_time").isNotNull())


def stream_refresh(log: UsageLog, run: RunParams, mart_root: str, query_dir: str, access_dir: str,
                   max_files: int | None = 1) -> DataFrame:
    """Keep the mart current from arriving statement and access log files.

    Two small state tables live under the mart: statements that arrived but
    are not staged yet (no access record so far) and access records whose
    statement is not staged yet.  Each access micro-batch is added to the
    latter; each statement micro-batch, together with both pending tables, is
    handed to an incremental refresh, which also restates staged statements
    whose access records came late, after which both pending tables
    keep only what is still unstaged.  A refresh therefore reads the new rows
    and the pending ones, never the whole history of arrivals.  State tables
    are versioned and stream progress is checkpointed, so a stopped stream
    restarts without loss or repeat; exact repeats of an access row collapse.
    """
    spark = log.spark
    ck = os.path.join(mart_root, "_checkpoints")
    mart = M.Mart(spark, mart_root)
    t_pq, t_pa = mart.table("stream", "pending_queries"), mart.table("stream", "pending_access")
    q_cols = [f.name for f in schemas.DECLARED["query_history"].fields]
    a_cols = [f.name for f in schemas.DECLARED["access_history"].fields]

    def pending(t, name: str) -> DataFrame:
        df = t.read()
        return spark.createDataFrame([], schemas.DECLARED[name]) if df is None else df

    def on_access(batch: DataFrame, batch_id: int) -> None:
        t_pa.write(pending(t_pa, "access_history").unionByName(batch.select(*a_cols)).distinct())

    def refresh_with(new_queries: DataFrame) -> None:
        cand_q = t_pq.write(with_pending(pending(t_pq, "query_history"), new_queries.select(*q_cols)))
        cand_a = pending(t_pa, "access_history")
        first = mart.load_state() is None
        M.refresh(log, run, mart_root, full_refresh=first, queries=cand_q, access=cand_a)
        staged = M.staged_ids(spark, mart_root)
        t_pq.write(cand_q.join(staged, "query_id", "left_anti"))
        t_pa.write(cand_a.join(staged, "query_id", "left_anti"))

    def on_queries(batch: DataFrame, batch_id: int) -> None:
        refresh_with(batch)

    _start(read_stream(spark, access_dir, "access_history", max_files), os.path.join(ck, "access"),
           on_access).awaitTermination()
    _start(read_stream(spark, query_dir, "query_history", max_files), os.path.join(ck, "queries"),
           on_queries).awaitTermination()
    # Access records that arrived after their statement, staged or not.
    arrived = M.staged_ids(spark, mart_root).unionByName(pending(t_pq, "query_history").select("query_id"))
    if not pending(t_pa, "access_history").join(arrived, "query_id", "left_semi").isEmpty():
        refresh_with(spark.createDataFrame([], schemas.DECLARED["query_history"]))
    return mart.fact()
