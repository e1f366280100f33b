"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from tests.support import collect_rows
from tillhouse import cli
from tillhouse.sources.store import Store


@pytest.fixture(autouse=True)
def keep_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_every_job_has_help(capsys):
    for argv in (["--help"], *([name, "--help"] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main(argv)
    assert "--inbox-poll-seconds" in capsys.readouterr().out


def test_report_is_saved_under_job_name(spark, tmp_path, odd_dir, capsys):
    cli.main(["escrow_ledger", "--data-dir", odd_dir, "--store-dir", str(tmp_path)])
    assert collect_rows(Store(spark, tmp_path).table("escrow_ledger"))[0][0] == date(
        2024, 2, 1
    )
    assert "escrow_ledger" in capsys.readouterr().out
