"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tagtrail.plans import jobs
from tagtrail.plans.reference_sql import REFERENCE_SQL

from rowcompare import difference, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    got = spark_rows(getattr(jobs, name)(spark, folder))
    expected = duckdb_rows(REFERENCE_SQL[name], folder)
    assert difference(got, expected) == ""
