"""Each job with a SQL restatement returns exactly what DuckDB computes from
the same tables, on the regular tables and on the copy with odd rows."""

import os

import pytest

from corpusflow.plans.oracles import ORACLES
from tests.helpers import duck_rows, rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = ORACLES[name]
    got = job(spark, tables_dir)
    expected_cols, expected = duck_rows(tables_dir, sql)
    assert got.columns == expected_cols
    assert rows(got.collect()) == expected
