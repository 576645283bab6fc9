import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from tidelog.plans import queries
from tidelog.plans.duckdb_sql import REFERENCE_SQL

DATASETS = ("sf0.001", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    df = getattr(queries, name)(spark, data_dir)
    got = spark_rows(df)
    cols, want = duckdb_rows(REFERENCE_SQL[name], data_dir)
    assert df.columns == cols
    assert got == want, diff(got, want)
