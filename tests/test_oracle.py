"""Each report with a SQL statement of its result agrees with DuckDB running that SQL."""

import pytest

from compare import duckdb_rows, same_rows
from conftest import data_dir
from pnlbook import reports
from pnlbook.plans.sql import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(reports, name)(spark, folder)
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    err = same_rows([tuple(r) for r in df.collect()], expected)
    assert err is None, err
