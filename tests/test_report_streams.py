"""Report streams keep their state in few partitions, whatever the session's shuffles use."""

import os

from costlens.streaming import streams
from tests.compare import assert_same_rows


def test_state_partitions_follow_the_cores(spark, sf001, scratch_dir):
    setting, checkpoint = "spark.sql.shuffle.partitions", f"{scratch_dir}/checkpoint"
    logins = spark.read.parquet(f"{sf001}/login_history.parquet")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        for part in range(2):
            logins.where(f"pmod(hash(event_id), 2) = {part}").write.mode("append").parquet(f"{scratch_dir}/logins")
            got = streams.run_report_stream(spark, f"{scratch_dir}/logins", "login_history", streams.login_failure_windows,
                                            f"{scratch_dir}/sink", checkpoint)
        assert spark.conf.get(setting) == "50"
    finally:
        spark.conf.set(setting, before)
    cores = max(streams.LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    for operator in ("0", "1"):
        assert len([d for d in os.listdir(f"{checkpoint}/state/{operator}") if d.isdigit()]) == cores
    assert_same_rows(got, streams.login_failure_windows(logins).toPandas())
