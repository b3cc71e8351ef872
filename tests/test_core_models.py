"""Every query with reference SQL against DuckDB, on a clean and a dirty input."""

from __future__ import annotations

import pytest

from costlens import jobs
from costlens.plans import duckdb_sql
from tests.compare import assert_same_rows, duck

NAMES = sorted(duckdb_sql.BY_QUERY)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, base)
    want = duck(base, duckdb_sql.BY_QUERY[name])
    assert_same_rows(got, want)
