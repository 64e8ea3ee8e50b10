"""Tests for the command-line interface."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from orderpulse import cli
from orderpulse.plans.defaults import DEFAULT_NOW
from orderpulse.plans.registry import JOBS
from tests.comparison import assert_same_rows


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    args = [
        "--now",
        "2025-03-15T21:00:00+05:30",
        "--status",
        "DELIVERED",
        "--threshold",
        "1.5",
        "--save",
        output_dir,
    ]
    cli.main(["stuck_orders", awkward_dir, *args])
    expected = JOBS["stuck_orders"](
        spark,
        awkward_dir,
        now=DEFAULT_NOW + timedelta(hours=1),
        status="DELIVERED",
        threshold=timedelta(seconds=1.5),
    )
    assert not expected.isEmpty()
    assert_same_rows(spark.read.parquet(output_dir), expected)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_documentation_lists_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


def test_parses_json_lists_and_boolean_flags():
    parser = cli.build_parser()
    assert parser.parse_args(
        ["topic_peek", "data", "--positions", "[1, 2]"]
    ).positions == [1, 2]
    assert parser.parse_args(["adhoc_sql", "data", "--history"]).history is True
