"""Every job with reference SQL returns the same rows as DuckDB over the
same tables, on the smallest scale and on the folder of odd rows."""

import pytest

from hydroroll import jobs
from hydroroll.plans.reference_sql import all_reference_sql
from tests.frames import assert_same_rows, duckdb_result

SQL = all_reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    expected = duckdb_result(path, SQL[name])
    actual = getattr(jobs, name)(spark, path).toPandas()
    assert_same_rows(actual, expected)
