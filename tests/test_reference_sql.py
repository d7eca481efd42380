"""Every job that has reference SQL must return exactly the rows that SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from plancraft import jobs
from plancraft.operators import sql as reference
from tests.compare import diff, duck_tables, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

NAMES = reference.available()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    con = duck_tables(folder)
    expected = rows_of_duck(con, reference.reference_sql(name))
    actual = rows_of_spark(getattr(jobs, name)(spark, folder))
    assert expected == actual, f"{name} at {scale}: {diff(expected, actual)}"
