"""Worked examples: prices with gaps and overage, costs of one warehouse-day, the fact, upsert."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from costlens.plans import costs, fact, rates
from costlens.plans.staging import accessed_objects
from tests.builders import query, table, ts

D = Decimal
ACCT = "A1"


def _sheet(spark, rows):
    return table(spark, "rate_sheet_daily", [
        {"date": d, "account_locator": ACCT, "usage_type": u, "currency": "USD", "effective_rate": D(r),
         "service_type": "COMPUTE"} for d, u, r in rows])


def _balances(spark, rows):
    return table(spark, "remaining_balance_daily", [
        {"date": d, "free_usage_balance": D(b), "capacity_balance": D(0), "on_demand_consumption_balance": D(0),
         "rollover_balance": D(0), "contract_number": 1, "currency": "USD"} for d, b in rows])


def test_prices_fill_gaps_and_follow_overage(spark):
    def day(n):
        return dt.date(2024, 1, n)
    sheet = _sheet(spark, [(day(1), "compute", "3.00"), (day(3), "compute", "3.50"),
                           (day(5), "overage-compute", "4.00")])
    bal = _balances(spark, [(day(1), "100"), (day(2), "-5"), (day(4), "0"), (day(5), "-1")])
    got = {r["date"]: r for r in rates.daily_rates(sheet, bal, ACCT, day(5)).collect()}
    assert sorted(got) == [day(1), day(2), day(4), day(5)]
    assert (got[day(1)]["effective_rate"], got[day(1)]["is_overage_rate"]) == (D("3.00"), False)
    assert (got[day(2)]["effective_rate"], got[day(2)]["is_overage_rate"]) == (D("4.00"), True)
    assert (got[day(4)]["effective_rate"], got[day(4)]["is_overage_rate"]) == (D("3.00"), False)
    assert (got[day(5)]["effective_rate"], got[day(5)]["is_latest_rate"]) == (D("4.00"), True)
    assert not got[day(4)]["is_latest_rate"]


def _cost_inputs(spark):
    qs = table(spark, "query_history", [
        query("A", "2024-01-01 10:29:00", "2024-01-01 11:15:00", warehouse_id=1, warehouse_size="Small",
              queued_overload_time=60000, credits_used_cloud_services=D("0.50")),
        query("B", "2024-01-01 10:00:00", "2024-01-01 10:10:00", warehouse_id=1, warehouse_size="Small",
              credits_used_cloud_services=D("0.25")),
        query("C", "2024-01-01 11:15:00", "2024-01-01 12:00:00", warehouse_id=1, warehouse_size="Small"),
        query("D", "2024-01-01 10:05:00", "2024-01-01 10:06:00", credits_used_cloud_services=D("0.25")),
        query("E", "2024-01-01 13:00:00", "2024-01-01 13:05:00", warehouse_id=1, warehouse_size="Small"),
    ])
    meter = table(spark, "warehouse_metering_history", [
        {"account_locator": ACCT, "warehouse_id": 1, "start_time": ts("2024-01-01 10:00:00"),
         "credits_used_compute": D(2), "credits_used_cloud_services": D("0.5")},
        {"account_locator": ACCT, "warehouse_id": 1, "start_time": ts("2024-01-01 11:00:00"),
         "credits_used_compute": D(4), "credits_used_cloud_services": D("0.5")},
    ])
    day = dt.date(2024, 1, 1)
    sheet = _sheet(spark, [(day, "compute", "3.00"), (day, "cloud services", "2.00")])
    price = rates.daily_rates(sheet, _balances(spark, [(day, "100")]), ACCT, day)
    return qs, costs.account_metering(meter, ACCT), price


def test_costs_of_one_warehouse_day(spark):
    qs, meter, price = _cost_inputs(spark)
    got = {r["query_id"]: r for r in costs.cost_per_query(qs, meter, price).collect()}
    assert sorted(got) == ["A", "B", "C", "D"]
    expect = {"A": (7.5, 0.4), "B": (1.5, 0.2), "C": (9.0, 0.0), "D": (0.0, 0.2)}
    for q, (cc, cs) in expect.items():
        assert got[q]["compute_cost"] == pytest.approx(cc)
        assert got[q]["cloud_services_cost"] == pytest.approx(cs)
        assert got[q]["query_cost"] == pytest.approx(cc + cs)
        assert got[q]["currency"] == "USD"
    assert sum(got[q]["compute_cost"] for q in got) == pytest.approx(18.0)
    assert got["A"]["execution_start_time"] == ts("2024-01-01 10:30:00")


def _objects(spark, rows):
    access = table(spark, "access_history", [
        {"query_id": q, "query_start_time": ts("2024-01-01 10:00:00"), "base_objects_accessed": j,
         "direct_objects_accessed": "[]", "objects_modified": "[]"} for q, j in rows])
    return accessed_objects(access)


def test_fact_splits_measures_in_both_modes(spark):
    qs, meter, price = _cost_inputs(spark)
    c = costs.cost_per_query(qs, meter, price)
    objs = _objects(spark, [
        ("A", '[{"objectName":"DB.S.T1"},{"objectName":"DB.S.T2"}]'),
        ("B", '[{"objectName":"DB.S.T1"},{"objectName":"DB.S2.T1"}]'),
        ("C", '[{"objectName":"DB.S.T1"},{"objectName":"DB.S.T1"}]'),
        ("D", '[]')])
    sessions = table(spark, "sessions", [{"session_id": 1, "login_event_id": 7, "user_name": "U1"}])
    from costlens.plans.dimensions import dim_table
    run_ts = dt.datetime(2024, 2, 1)
    dt_ = dim_table(table(spark, "catalog_tables", []), objs, run_ts)
    ref = fact.fact_usage_metrics(qs, objs, sessions, c, run_ts, corrected=False).collect()
    cor = fact.fact_usage_metrics(qs, objs, sessions, c, run_ts, corrected=True, dim_table=dt_).collect()

    def by_query(rows, key):
        out = {}
        for r in rows:
            out.setdefault(r[key], []).append(r["query_cost"])
        return out

    r = by_query(ref, "access_history_id")
    k = by_query(cor, "query_id")
    assert r["A"] == pytest.approx([3.95, 3.95]) and k["A"] == pytest.approx([3.95, 3.95])
    assert r["B"] == pytest.approx([1.7, 1.7]) and k["B"] == pytest.approx([0.85, 0.85])
    assert r["C"] == pytest.approx([18.0]) and k["C"] == pytest.approx([9.0])
    assert "D" not in r and "D" not in k
    a_rows = [x for x in cor if x["query_id"] == "A"]
    assert all(x["query_time_in_secs"] == pytest.approx(1380.0) for x in a_rows)
