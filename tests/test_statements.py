"""Every job with a DuckDB statement gives the statement's rows, on clean and on dirty tables."""

import pytest

from oracle_compare import differences, duck_connection, rows_of_duck, rows_of_spark
from playlog import jobs
from playlog.plans.statements import statements

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_statement(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, path)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck_connection(path), statements()[name], columns)
    assert not differences(got, want)
