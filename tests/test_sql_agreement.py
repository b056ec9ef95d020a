"""Every job that has a plain-SQL statement returns exactly that statement's rows (DuckDB over
the same tables), on a regular sample and on the sample with nulls and repeated rows."""

import pytest

from cdmaudit import runs, sql
from tests.helpers import duckdb_over, duckdb_rows, rows_of

# The slowest statements (recursive hierarchy in SQL) are checked on the small samples only.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def engines(data_dir):
    return {name: duckdb_over(f"{data_dir}/{name}") for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_its_sql(spark, data_dir, engines, folder, name):
    df = getattr(runs, name)(spark, f"{data_dir}/{folder}")
    cols, expected = duckdb_rows(engines[folder], sql.statement(name))
    assert df.columns == cols
    assert rows_of(df) == expected
