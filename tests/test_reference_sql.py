"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from presslake.operators.reference_sql import reference_sql
from presslake.plans import jobs

from rows import TABLES, diff, duckdb_rows, normalized

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    sql = reference_sql()[name]
    got = getattr(jobs, name)(spark, sf001).collect()
    want = duckdb_rows(sf001, sql, TABLES)
    assert normalized(got) == normalized(want), diff(got, want)
