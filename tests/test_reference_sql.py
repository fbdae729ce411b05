"""Every job with reference SQL returns the same rows as the SQL run by DuckDB."""

import pytest

from meterline.plans import jobs
from meterline.plans.sql import names, reference_sql
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows

NAMES = names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    con = duckdb_over(data_dir)
    want = duck_rows(con, reference_sql(name))
    assert_same_rows(spark_rows(df), want, df.columns)
