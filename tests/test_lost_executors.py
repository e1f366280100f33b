"""Tests that simulate executor loss by repeatedly dropping shuffle output while a job runs."""

import pytest

from tests.support import assert_equals_sql, losing_shuffle_output
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.jobs.orders import place_orders
from tillhouse.jobs.reports import order_history


@pytest.mark.parametrize("job", [place_orders, order_history])
def test_numbering_stays_gapless_when_stages_are_recomputed(
    spark, odd_dir, everything_hot, job
):
    with losing_shuffle_output(spark):
        assert_equals_sql(job(spark, odd_dir), equivalent_sql(job), odd_dir)
