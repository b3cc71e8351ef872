"""The profile of repeated rows. All rows are made up."""

from __future__ import annotations

from costlens.plans.validation import duplicate_profile
from tests.compare import rows_shuffled


def test_repeats_are_counted_without_shuffling_whole_rows(spark):
    long = "x" * 5000
    rows = [(f"k{i}", long + str(i), None) for i in range(400)] + [("k1", long + "1", None), ("k2", None, long), ("k2", long, None), (None, long, None)]
    profile = duplicate_profile(spark.createDataFrame(rows, "k string, a string, b string"), "t")
    assert [tuple(r) for r in profile.collect()] == [("t", 404, 403, 1, "k", 1, 1)]
    assert rows_shuffled(profile, "shuffleBytesWritten") < 100_000 and rows_shuffled(profile, "dataSize") < 200_000
