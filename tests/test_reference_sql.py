"""Spark results equal DuckDB's answers to the reference SQL over the same source tables."""

import pytest

from berth.plans import jobs
from berth.plans.reference_sql import available, reference_sql
from tests.compare import data_dir, duck, duck_rows, spark_rows

# Queries whose result depends on the reference SQL alone (not on a stored run).
CHECKED = [n for n in available() if n not in {"daily_load", "run_transform", "resume_after_failure", "load_event_files",
                                               "file_manifest", "reprice_as_of"}]


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.001"))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, con, name):
    _, expected = duck_rows(con, reference_sql(name))
    assert spark_rows(getattr(jobs, name)(spark, data_dir("sf0.001"))) == expected
