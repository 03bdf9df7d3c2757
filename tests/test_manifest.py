"""Tests for manifest import, upsert, reset and readiness. The corrupt files are synthetic."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from courtledger.functions.times import format_utc
from courtledger.plans.manifest import files, maintenance
from courtledger.plans.manifest.readiness import check_readiness
from courtledger.sources.table import Table
from tests.support.made_up import (
    timestamp_at,
    with_failing_task,
    make_log_df,
    progress_files,
    make_log_record,
)
from tests.support.tables import collect_sorted_tuples

NOON = timestamp_at(12 * 3600) + "+00:00"
VALID_MANIFEST = json.dumps(
    {"teams": {"k": NOON}, "games": {"b": NOON, "a": 5}, "players": {"p": NOON}}
)


def test_import_publishes_marks_and_reports_corrupt_files(spark, tmp_path, caplog):
    files_df = progress_files(
        spark, (1, VALID_MANIFEST), (1, VALID_MANIFEST[:-1]), (2, None), (3, " ")
    )
    marks_df = maintenance.import_files(files_df, str(tmp_path))
    assert collect_sorted_tuples(marks_df, "file_id", "is_current") == [(1, False)] * 4
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/damaged_files").read(), "file_id"
    ) == [(2,), (4,)]
    assert "2 progress files are damaged" in caplog.text


def test_upsert_updates_timestamps_idempotently_and_preserves_data_on_failure(
    spark, tmp_path
):
    load_initial_marks = partial(
        files.current_marks, progress_files(spark, (1, VALID_MANIFEST))
    )
    manifest = Table(
        spark,
        f"{tmp_path}/manifest",
        key=files.MARK_KEY_COLUMNS,
        initial=load_initial_marks,
    )
    quarantine = Table(spark, f"{tmp_path}/rejected")
    evening = 20 * 3600
    log_entries = [(0, "b"), (evening, "a"), (0, "c"), (evening, "c"), (0, "")]
    lines = (
        make_log_record(second, f"marked completed domain=games key={key}")
        for second, key in log_entries
    )
    updates_df = maintenance.extract_logged_marks(make_log_df(spark, *lines))

    def upsert_and_collect_changes(marks_df):
        merged_df = maintenance.upsert_marks(manifest, marks_df, quarantine)
        return collect_sorted_tuples(
            merged_df.filter("change != 'kept'"), "mark_key", "change"
        )

    assert upsert_and_collect_changes(updates_df) == [
        ("a", "refreshed"),
        ("c", "inserted"),
    ]
    assert upsert_and_collect_changes(updates_df) == []
    with pytest.raises(Exception, match="disk on fire"):
        upsert_and_collect_changes(
            with_failing_task(updates_df.withColumn("mark_key", F.lit("d"))).fillna("d")
        )
    games_df = manifest.read().filter("domain = 'games'")
    assert collect_sorted_tuples(
        games_df, "mark_key", format_utc(F.col("completed_at"))
    ) == [
        ("a", timestamp_at(evening) + "+00:00"),
        ("b", NOON),
        ("c", timestamp_at(evening) + "+00:00"),
    ]
    assert collect_sorted_tuples(quarantine.read(), "line_no") == [(5,)]


@pytest.mark.parametrize(
    ("domains", "left"),
    [
        (
            ["players", "unknown"],
            {"games": {"a": None, "b": NOON}, "teams": {"k": NOON}},
        ),
        (None, {}),
    ],
)
def test_reset_saves_one_sorted_document_per_league(spark, tmp_path, domains, left):
    latest_files_df = files.get_latest_files(
        progress_files(spark, (1, VALID_MANIFEST), (2, VALID_MANIFEST), (2, "["))
    )
    remaining_df = maintenance.drop_domains(files.parse_marks(latest_files_df), domains)
    files.save_documents(remaining_df, latest_files_df, str(tmp_path))
    documents = {
        file.parent.name: file.read_text().strip() for file in tmp_path.rglob("part-*")
    }
    expected = json.dumps(left, sort_keys=True, separators=(",", ":"))
    assert documents == {"league_id=1": expected, "league_id=2": "{}"}


def test_readiness_requires_valid_latest_files_and_writable_directory(spark, tmp_path):
    recovered_files_df = progress_files(spark, (1, ""), (1, VALID_MANIFEST), (2, None))
    assert check_readiness(recovered_files_df, str(tmp_path)).is_ready()
    assert not list(tmp_path.iterdir())

    failed_check = check_readiness(
        progress_files(spark, (1, VALID_MANIFEST), (1, "[]")), str(tmp_path)
    )
    assert not failed_check.is_ready() and collect_sorted_tuples(
        failed_check.leagues_not_ready()
    ) == [(1, 2)]

    (tmp_path / "file").touch()
    assert not check_readiness(recovered_files_df, f"{tmp_path}/file/output").is_ready()
