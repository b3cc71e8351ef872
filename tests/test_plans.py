"""Plan properties: everything runs as JVM expressions, and statement-level joins are hash joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from costlens import jobs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
QUERIES = ["cost_per_query", "fact_usage_metrics", "fact_usage_metrics_corrected", "dim_table", "dim_warehouse",
           "query_fingerprint_cost", "user_activity_sessions", "password_spray_suspects", "table_usage_daily",
           "warehouse_concurrency_peak", "column_usage", "daily_credit_forecast", "cost_coverage_gaps"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cost_plan_joins(spark, sf001):
    plan = _plan(jobs.cost_per_query(spark, sf001))
    # Nested loops only against the one-row latest price.
    assert plan.count("BroadcastNestedLoopJoin") <= 2
    assert "CartesianProduct" not in plan


def test_corrected_star_properties(spark, sf01):
    rel = jobs.check_relationships(spark, sf01)
    assert rel.where("mode = 'corrected' AND (orphan_rows > 0 OR orphan_keys > 0)").count() == 0
    fact = jobs.fact_usage_metrics_corrected(spark, sf01)
    costs = jobs.cost_per_query(spark, sf01)
    diff = (fact.groupBy("query_id").agg(F.sum("query_cost").alias("f"))
            .join(costs.select("query_id", F.round("query_cost", 5).alias("c")), "query_id")
            .agg(F.max(F.abs(F.col("f") - F.col("c")))).first()[0])
    assert diff is None or diff < 1e-9
    assert jobs.data_checks_cost_per_query(spark, sf01).where("NOT passed").count() == 0
    assert jobs.check_unique_star(spark, sf01).count() == 0
