"""Every query with reference SQL agrees with DuckDB on the test tables."""

import os

import pytest

from oracle_check import compare, duck
from ticklake.plans.oracle import oracle_pairs

PAIRS = oracle_pairs()


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    sql, fn = PAIRS[name]
    got = fn(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    assert compare(got, want) == []
