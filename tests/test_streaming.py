"""Tests for streaming jobs across restarts, using synthetic late, duplicate and out-of-order data."""

import json
import os
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from courtledger.session import SHUFFLE_PARTITIONS
from courtledger.sources.landing import LandingZone
from courtledger.streaming.box_scores import LiveBoxScores
from courtledger.streaming.counter_windows import CounterWindows
from courtledger.streaming.game_completion import GameCompletion
from courtledger.streaming.run_activity import RunActivity
from tests.support.made_up import (
    BOX,
    make_box_score,
    make_log_df,
    make_metric_event,
    metric_events,
    payloads,
    play_by_play,
    make_log_record,
    response,
)
from tests.support.tables import collect_sorted_tuples


def land_and_run(job, df=None):
    landing = LandingZone(job.spark, f"{job.path}/landing", job.SCHEMA)
    if df is not None:
        landing.deliver(df)
    job.follow(landing)
    return job.result()


def simulate_crash_before_commit(job):
    """Delete each query's latest commit to simulate a crash between a batch's write and commit."""
    for commits_dir in Path(job.path).glob("progress/*/commits"):
        latest_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink()


def test_only_newer_valid_box_score_replaces_game_rows(spark, tmp_path):
    job = LiveBoxScores(spark, str(tmp_path))
    first_batch = [
        make_box_score(game, 1, 2, second=5) for game in ("shrinks", "empties", "stays")
    ]
    land_and_run(job, payloads(spark, *first_batch))
    updates = [
        make_box_score("shrinks", 9, second=6),
        make_box_score("empties", second=6),
    ]
    land_and_run(job, payloads(spark, *updates, response(BOX, "{", "stays", second=7)))
    simulate_crash_before_commit(job)
    result = land_and_run(
        job, payloads(spark, *first_batch, make_box_score("stays", 8, second=4))
    )
    assert collect_sorted_tuples(result, "game_id", "pts") == [
        ("shrinks", 9),
        ("stays", 1),
        ("stays", 2),
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "body", "verdict") == [
        ("{", "not_json")
    ]


def test_game_completion_uses_earliest_valid_responses(spark, tmp_path):
    job = GameCompletion(spark, str(tmp_path))
    first_batch = [make_box_score("g", 1, second=9), response(BOX, "{}", "g")]
    assert (
        land_and_run(job, payloads(spark, *first_batch)).first().state
        == "waiting_for_events"
    )
    simulate_crash_before_commit(job)
    late_responses = [make_box_score("g", 1, second=2), play_by_play("g", second=4)]
    (game,) = land_and_run(
        job, payloads(spark, *first_batch, *late_responses)
    ).collect()
    assert (game.state, game.unusable_responses) == ("complete", 1)
    assert (game.box_at.second, game.completed_at.second) == (2, 4)


def test_counter_windows_deduplicate_and_quarantine_late_increments(spark, tmp_path):
    job = CounterWindows(spark, str(tmp_path))
    first_batch = [
        make_metric_event("m", 3, second=7200, delay=600),
        make_metric_event("m", 50, delay=601),
    ]
    land_and_run(job, metric_events(spark, *first_batch))
    simulate_crash_before_commit(job)
    out_of_order = [
        make_metric_event("m", 1, second=7259),
        make_metric_event("m", 6, second=600),
    ]
    result = land_and_run(job, metric_events(spark, *first_batch, *out_of_order))
    assert (
        collect_sorted_tuples(result, "total", "increments")
        == [(4, 2)] * 5 + [(6, 1)] * 5
    )
    assert collect_sorted_tuples(job.late_events.read(), "amount") == [(50,)]


def test_on_time_increments_in_delayed_files_are_counted(spark, tmp_path):
    job = CounterWindows(spark, str(tmp_path))
    land_and_run(
        job,
        metric_events(
            spark, make_metric_event("m", 1), make_metric_event("m", 2, second=9000)
        ),
    )
    delayed_file = tmp_path / "landing" / "delayed.json"
    delayed_file.write_text(json.dumps(make_metric_event("m", 10)))
    os.utime(delayed_file, (1e9, 1e9))
    assert collect_sorted_tuples(land_and_run(job), "total") == [(2,)] * 5 + [(11,)] * 5


def test_state_store_defaults_to_rocksdb_with_one_partition_per_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS)
    land_and_run(
        RunActivity(session, str(tmp_path)),
        make_log_df(session, make_log_record(0, "a")),
    )
    state_stores = list(tmp_path.glob("progress/stretches/state/0/[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism
    assert session.conf.get(SHUFFLE_PARTITIONS, None) is None
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress/stretches/offsets/0").read_text()
    )


def test_job_with_trigger_interval_runs_until_query_fails(spark, tmp_path):
    job = RunActivity(spark, str(tmp_path))
    landing = LandingZone(spark, f"{tmp_path}/landing", job.SCHEMA)
    landing.deliver(make_log_df(spark, make_log_record(0, "a")))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.follow, landing, every="1 second")
        while not job.table.exists():
            assert not wait([future], timeout=0.5).done
        (tmp_path / "draft").write_text("no JSON\n")
        (tmp_path / "draft").rename(tmp_path / "landing" / "broken.json")
        with pytest.raises(StreamingQueryException, match="broken.json"):
            future.result()
    assert job.result().count() == 1


def test_late_log_line_merges_two_activity_sessions(spark, tmp_path):
    job = RunActivity(spark, str(tmp_path))
    first_batch = make_log_df(
        spark,
        make_log_record(0, "a"),
        make_log_record(60, "b"),
        make_log_record(180, "c", level="ERROR"),
    )
    assert collect_sorted_tuples(
        land_and_run(job, first_batch), "n_records", "problems"
    ) == [(1, 1), (2, 0)]
    land_and_run(
        job,
        first_batch.union(make_log_df(spark, make_log_record(120, "late"), log_id=2)),
    )
    simulate_crash_before_commit(job)
    assert collect_sorted_tuples(land_and_run(job), "n_records", "problems") == [(4, 1)]


def corrupt_files(files):
    """Overwrite the files with invalid data so that any job reading them fails."""
    assert [file.write_text("junk") for file in files]


def test_batch_reads_only_affected_season_partitions(spark, tmp_path):
    job = LiveBoxScores(spark, str(tmp_path))
    land_and_run(
        job,
        payloads(
            spark, make_box_score("old", 1, season="2024-25"), make_box_score("new", 1)
        ),
    )
    corrupt_files(tmp_path.glob("box_scores/**/shelf=2024-25/*.parquet"))
    land_and_run(job, payloads(spark, make_box_score("new", 2, second=1)))
    assert collect_sorted_tuples(job.table.read(["2025-26"]), "pts") == [(2,)]


def test_activity_session_spans_midnight_and_batch_reads_only_affected_days(
    spark, tmp_path
):
    job = RunActivity(spark, str(tmp_path))
    next_day_records = [
        make_log_record(second, "b").replace("-13T", "-14T") for second in (10, 20)
    ]
    assert collect_sorted_tuples(
        land_and_run(
            job, make_log_df(spark, make_log_record(86_390, "a"), next_day_records[0])
        ),
        "n_records",
    ) == [(2,)]
    corrupt_files(tmp_path.glob("stretches/**/day=2026-04-13/*.parquet"))
    land_and_run(job, make_log_df(spark, next_day_records[1], log_id=2))
    assert collect_sorted_tuples(job.table.read([date(2026, 4, 14)]), "n_records") == [
        (2,)
    ]
