"""Every query with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

import compare
from pricelake.operators import sql as reference_sql
from pricelake.plans import analytics

NAMES = [n for n in reference_sql.available() if hasattr(analytics, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, odd_dir, name, tables):
    root = f"{data_dir}/sf0.01" if tables == "sf0.01" else odd_dir
    if not os.path.isdir(root):
        pytest.skip(f"no {tables} tables")
    df = getattr(analytics, name)(spark, root)
    cols, expected = compare.duck_rows(root, reference_sql.sql_for(name))
    assert df.columns == cols
    assert compare.diff([tuple(r) for r in df.collect()], expected) == []
