"""Compare each job that has an exact result with its equivalent SQL. ``--shops`` selects the datasets."""

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import assert_equals_sql, sample_data_path, write_data_dir
from tillhouse.cli import discover_jobs
from tillhouse.equivalent_sql import equivalent_sql, has_equivalent_sql
from tillhouse.session import changed_settings

EXACT_JOBS = {
    name: job for name, job in discover_jobs().items() if has_equivalent_sql(job)
}


def pytest_generate_tests(metafunc):
    metafunc.parametrize("shop_name", metafunc.config.getoption("--shops").split(","))


@pytest.fixture
def few_tasks(spark):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def data_dir(request, shop_name, tmp_path):
    kind, _, seed = shop_name.partition("-")
    if kind == "hot":
        request.getfixturevalue("everything_hot")
        request.getfixturevalue("few_tasks")
    if seed:
        return write_data_dir(tmp_path, **generate_edge_case_tables(int(seed)))
    return write_data_dir(tmp_path) if kind == "empty" else sample_data_path(shop_name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_equivalent_sql(spark, data_dir, name):
    job = EXACT_JOBS[name]
    assert_equals_sql(job(spark, data_dir), equivalent_sql(job), data_dir)
