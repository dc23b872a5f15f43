"""Tests for CLI configuration, exit codes and end-to-end scheduled runs."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strata import cli
from strata.jobs.upkeep import get_table_statuses
from strata.plans import gold, silver
from tests.support import raw

EXAMPLE_SETTINGS = Path(__file__).parents[1] / "strata.example.toml"


def outcomes(lake):
    return [stage["status"] for stage in lake.runs.last().note["stages"]]


def behind(lake):
    return {
        (status.layer, status.table_name)
        for status in get_table_statuses(lake)
        if status.behind
    }


def strata(lake, *args):
    return cli.main([*args, "--lake", lake.root], lake.spark)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("status", "No lake folder"),
        ("status --config absent.toml", "absent.toml"),
        ("ingest --source jdbc --lake anywhere", "Not configured: jdbc"),
        ("silver --table silver_order", "invalid choice"),
    ],
)
def test_invalid_usage_exits_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split(), spark)
    assert message in capsys.readouterr().err
