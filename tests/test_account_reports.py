"""Hand-worked rows for the account bill, replication costs, the column log and statement complexity; all made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from costlens.plans import access, checks, rates
from tests.builders import query, table, ts

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def _prices(spark):
    sheet = table(spark, "rate_sheet_daily", [
        {"date": D1, "account_locator": a, "usage_type": u, "service_type": "COMPUTE", "currency": "USD",
         "effective_rate": Decimal(r)} for a, u, r in (("A", "compute", 2), ("A", "cloud services", 3), ("B", "compute", 5))])
    zero = {"free_usage_balance": Decimal(0), "on_demand_consumption_balance": Decimal(0), "rollover_balance": Decimal(0)}
    balance = table(spark, "remaining_balance_daily", [
        {"date": d, "contract_number": 1, "currency": "USD", "capacity_balance": Decimal(9), **zero} for d in (D1, D2)])
    return rates.rates_by_account(sheet, balance)


def _replication(spark):
    rows = [{"account_locator": a, "usage_date": d, "database_id": 1, "database_name": n, "credits_used": Decimal(c),
             "bytes_transferred": 10} for a, d, n, c in (("A", D1, "OLD", 1), ("A", D2, "NEW", 2), ("B", D1, "X", 1), ("C", D1, "Y", 1))]
    return table(spark, "replication_usage_history", [*rows, rows[0]])


def test_column_log_keeps_the_good_list_beside_a_malformed_one(spark):
    good = '[{"objectDomain":"Table","objectId":7,"objectName":"D.S.T","columns":[{"columnId":1,"columnName":"a"},{"columnId":2}]},{"objectName":"@stage"}]'
    rows = [{"query_id": "q", "query_start_time": ts("2025-01-01"), "base_objects_accessed": good, "objects_modified": "[{"},
            {"query_id": "r", "user_name": "V", "base_objects_accessed": "{}", "objects_modified": good}]
    found = access.column_access_log(table(spark, "access_history", rows + rows),
                                     table(spark, "query_history", [query("q", "2025-01-01", None, user_name="U")]))
    assert sorted((r.query_id, r.user_name, r.access, r.object_id, r.column_id, r.column_name) for r in found.collect()) == [
        ("q", "U", "read", 7, 1, "a"), ("r", "V", "write", 7, 1, "a")]


def test_orphans_are_counted_by_row_and_by_key(spark):
    keys = [k for k, _, _ in checks.RELATIONSHIPS]
    fact = spark.createDataFrame([tuple(v for _ in keys) for v in ("x", "y", "y", None)], ", ".join(f"{k} string" for k in keys))
    columns = {}
    for _, d, c in checks.RELATIONSHIPS:
        columns.setdefault(d, []).append(c)
    dims = {d: spark.createDataFrame([tuple("x" for _ in cs)], ", ".join(f"{c} string" for c in cs)) for d, cs in columns.items()}
    found = checks.check_relationships({"m": fact}, dims).collect()
    assert len(found) == len(keys) and {(r.orphan_rows, r.orphan_keys) for r in found} == {(3, 1)}
