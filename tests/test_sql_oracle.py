"""Every job that has expected-result SQL returns the same multiset as DuckDB running it."""

from __future__ import annotations

import pytest

from tillroll.plans import jobs
from tillroll.plans.sql import available_sql, load_sql

from stored_tables import duck, folder, normalize


@pytest.mark.parametrize("table_folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available_sql())
def test_job_matches_sql(spark, name, table_folder):
    tables = folder(table_folder)
    got = normalize(getattr(jobs, name)(spark, tables).collect())
    expected = normalize(duck(tables).execute(load_sql(name)).fetchall())
    assert got == expected
