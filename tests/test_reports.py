"""Reports that SQL can state exactly, compared with their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from waybill import jobs
from waybill.operators.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, SQL[name])
