"""End-to-end CLI tests, from landing files to exports and snapshots."""

import logging
import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from courtledger.catalog import get_named_queries
from courtledger.cli import build_log_formatter, main
from courtledger.operators.documents import CHARSET_ERROR_MESSAGE
from courtledger.plans.ingest.artifacts import BOX_SCORES
from courtledger.plans.ingest.warehouse import Warehouse
from courtledger.plans.logs.runs import summarize_runs
from courtledger.sources import schemas
from courtledger.sources.landing import LandingZone
from courtledger.streaming.game_completion import GameCompletion
from tests.support.made_up import (
    game,
    listing,
    make_log_df,
    payloads,
    make_season_responses,
)
from tests.support.tables import read_table_rows, collect_sorted_tuples

ROOT = Path(__file__).parents[1]


@pytest.fixture
def landing(spark, tmp_path):
    path = str(tmp_path / "landing")
    responses = payloads(
        spark, *make_season_responses(), listing(season="2024-25"), *game("g")
    )
    LandingZone(spark, path, schemas.PAYLOADS).deliver(responses)
    return ["--landing", path]


def read_output_files(capsys) -> str:
    output_dir = Path(capsys.readouterr().out.strip())
    return "".join(file.read_text() for file in sorted(output_dir.glob("part-*")))


def test_ingest_reset_export_and_metrics_end_to_end(
    spark, landing, tmp_path, capsys, caplog
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    with caplog.at_level(logging.INFO, "courtledger"):
        assert (
            main(["ingest", "teams", "--season", "2025-26", *landing, *warehouse_args])
            == 0
        )
    log_df = make_log_df(
        spark, *map(build_log_formatter("run1").format, caplog.records)
    )
    assert collect_sorted_tuples(
        summarize_runs(log_df), "run_id", "subcommand", "season", "outcome"
    ) == [("run1", "teams", "2025-26", "success")]

    assert main(["reset", "--domain", "teams", *warehouse_args]) == 0
    # The landing zone has no team stats for the other season.
    assert main(["ingest", "teams", *landing, *warehouse_args]) == 1

    assert (
        main(
            [
                "export",
                "--artifact",
                "teams",
                "--output",
                f"{tmp_path}/csv",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert read_output_files(capsys).count("2025-26,1,,16,") == 1
    assert main(["metrics", "--output", f"{tmp_path}/metrics", *warehouse_args]) == 0
    assert {
        'job_rows_written_total{artifact="teams",job="ingest_teams"} 2',
        'job_runs_total{job="ingest_teams",outcome="error"} 1',
        'job_runs_total{job="ingest_teams",outcome="success"} 2',
    } <= set(read_output_files(capsys).splitlines())


def test_adopt_imports_existing_tables_only_once(spark, folders, tmp_path):
    command = ["adopt", "--source", folders["tiny"], "--warehouse", str(tmp_path)]
    assert [main(command), main(command)] == [0, 1]
    adopted_df = Warehouse(spark, str(tmp_path)).table(BOX_SCORES).read()
    assert adopted_df.count() == len(read_table_rows(folders["tiny"], "box_scores"))


def test_follow_processes_available_data_and_exits(spark, landing, tmp_path):
    assert (
        main(["follow", "game_completion", "--output", f"{tmp_path}/live", *landing])
        == 0
    )
    games_df = GameCompletion(spark, f"{tmp_path}/live").result()
    assert collect_sorted_tuples(games_df, "game_id", "state") == [("g", "complete")]


def test_ready_fails_if_output_is_not_writable(spark, folders, tmp_path):
    (tmp_path / "file").touch()
    command = ["ready", "--data", folders["empty"], "--output"]
    assert [
        main([*command, str(tmp_path)]),
        main([*command, f"{tmp_path}/file/output"]),
    ] == [0, 1]


def test_parsing_fails_on_non_utf8_jvm_charset(folders):
    command = ["query", "enumerate_game_ids", "--data", folders["tiny"]]
    result = subprocess.run(
        [sys.executable, "-m", "courtledger", *command],
        cwd=ROOT,
        env=os.environ | {"JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1 and CHARSET_ERROR_MESSAGE in result.stderr


def test_every_query_is_documented():
    guide = (ROOT / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", guide, re.M)) == set(get_named_queries())


def test_queries_are_listed_and_run_by_name(spark, folders, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "team_season_stats",
                "--data",
                folders["tiny"],
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert "w_pct" in spark.read.parquet(output_path).columns
