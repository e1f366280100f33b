"""Tests for streaming jobs with duplicate rows across micro-batches and with restarts."""

import contextlib
import json
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support import (
    assert_equals_sql,
    at,
    stopping_before_commit_of,
)
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.jobs.accounts import replay_account_requests
from tillhouse.jobs.catalog import catalog_import
from tillhouse.plans.lineage import scratch_path
from tillhouse.sources.store import Store
from tillhouse.streaming import requests


def write_backdated_file(path: Path, content: bytes, days_old=0):
    path.write_bytes(content)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def test_interrupted_replay_resumes_and_restores_session_config(
    spark, tmp_path, odd_dir
):
    original_conf = spark.conf.getAll
    with stopping_before_commit_of("refused_requests", passed=1):
        requests.order_intake_stream(spark, odd_dir, tmp_path)
    result = requests.order_intake_stream(spark, odd_dir, tmp_path)
    assert_equals_sql(result, equivalent_sql(requests.order_intake_stream), odd_dir)
    assert (
        len(Store(spark, tmp_path).listings["refused_requests"].folders) == 3
        and spark.conf.getAll == original_conf
    )


def test_micro_batch_cleans_up_scratch_files(spark, tmp_path, odd_dir):
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    requests.order_intake_stream(spark, odd_dir, tmp_path)
    assert set(scratch_dir.iterdir()) == paths_before
