"""The star checks look up the keys of all facts in one pass over the dimensions."""

from pyspark.sql import functions as F

from costlens.plans.checks import RELATIONSHIPS, check_relationships


def test_relationships_read_each_dimension_once_for_all_facts(spark):
    text = lambda c: F.col("id").cast("string").alias(c)
    dims = {d: spark.range(7, 9).select(*{c: text(c) for _, e, c in RELATIONSHIPS if e == d}.values())
            for _, d, _ in RELATIONSHIPS}
    facts = {mode: spark.range(8, 10).select(*[text(k) for k, _, _ in RELATIONSHIPS]) for mode in ("reference", "corrected")}
    got = check_relationships(facts, dims)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (7, 9") == len(RELATIONSHIPS)
    assert sorted(map(tuple, got.collect())) == sorted(
        (mode, k, f"{d}.{c}", 1, 1) for mode in facts for k, d, c in RELATIONSHIPS)
