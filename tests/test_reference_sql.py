"""Every query that has reference SQL returns the rows DuckDB computes from it."""

import pytest

from gridrisk import jobs
from gridrisk.sql import names, reference_sql
from helpers import assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    rel = con.sql(reference_sql(name))
    assert list(rel.columns) == df.columns
    assert_same_rows(spark_rows(df), rel.fetchall())
