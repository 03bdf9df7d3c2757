"""Tests for atomic writes to published tables and CSV artifacts."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtledger.session import get_shared_folder
from courtledger.sources.csv_artifacts import CsvArtifacts
from courtledger.sources.literals import literal_dataframe
from courtledger.sources.table import Table, publish
from tests.support.made_up import with_failing_task
from tests.support.tables import collect_sorted_tuples

SCHEMA = "game string, pts int"


def scores(spark, *rows):
    return literal_dataframe(
        spark, [{"game": game, "pts": pts} for game, pts in rows], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, key=["game"])


@pytest.fixture
def exports(spark, tmp_path):
    return CsvArtifacts(spark, str(tmp_path))


def test_rows_are_replaced_and_deleted_by_key(spark, table):
    assert table.read().columns == ["game", "pts"] and not table.exists()
    table.replace(
        scores(spark, ("a", 1), ("a", 1), ("b", 2), ("b", 3), ("c", 4), (None, 5))
    )
    snapshot_df = table.read()
    table.replace(
        scores(spark, ("b", 9), (None, 6)), clearing=scores(spark, ("c", 0), ("b", 0))
    )
    assert collect_sorted_tuples(table.read()) == [
        (None, 6),
        ("a", 1),
        ("a", 1),
        ("b", 9),
    ]
    assert snapshot_df.count() == 6


def test_schema_evolution_adds_new_columns_and_keeps_existing_ones(spark, table):
    table.replace(scores(spark, ("a", 1)))
    table.replace(scores(spark, ("b", 2)).withColumnRenamed("pts", "odd.name"))
    assert table.read().columns == ["game", "pts", "odd.name"]
    assert collect_sorted_tuples(table.read()) == [("a", 1, None), ("b", None, 2)]


def test_failed_write_is_not_visible_and_does_not_block_next_write(spark, table):
    table.replace(scores(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(with_failing_task(scores(spark, ("a", 2))))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(scores(spark, ("b", 3)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]


def test_compaction_includes_initial_rows_and_preserves_batch_idempotency(spark, table):
    seeded_table = replace(table, initial=lambda: scores(spark, ("old", 0), ("a", 0)))
    seeded_table.replace(scores(spark, ("a", 1)), batch_id=0)
    with pytest.raises(ValueError, match="initial rows"):
        table.read()
    seeded_table.replace(scores(spark, ("b", 2)), batch_id=1)
    seeded_table.compact()
    table.replace(scores(spark, ("b", 99)), batch_id=1)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("old", 0)]
    assert all("_version=3" in file for file in table.read().inputFiles())


def test_small_writes_are_compacted_without_rewriting_other_partitions(spark, table):
    def make_season_scores(season, *rows):
        return scores(spark, *rows).withColumn("season", F.lit(season))

    table = replace(table, partition_by="season")
    expected = {"past": 0}
    table.replace(make_season_scores("old", ("past", 0), ("0", 0)))
    original_files = set(table.read().inputFiles())
    for i in range(100):
        game = str(i * 7 % 23)
        deleted_game = str(i * 5 % 23)
        table.replace(
            make_season_scores("new", (game, i)),
            clearing=scores(spark, (deleted_game, 0)),
        )
        expected.pop(deleted_game, None)
        expected[game] = i
    scratch_paths = set(Path(get_shared_folder(spark)).iterdir())
    assert collect_sorted_tuples(table.read(), "game", "pts") == sorted(
        expected.items()
    )
    assert collect_sorted_tuples(table.read(["old"]), "game") == [("past",)]
    assert set(Path(get_shared_folder(spark)).iterdir()) == scratch_paths
    files = table.read().inputFiles()
    assert {file for file in files if "season=old" in file} == original_files and len(
        files
    ) < 25


def test_special_partition_values_round_trip(spark, tmp_path):
    rows = [(None, 1), ("", 2), ("007", 3), ("a/b=c", 4), ("{x}*", 5)]
    assert (
        collect_sorted_tuples(
            publish(scores(spark, *rows), str(tmp_path), partition_by="game")
        )
        == rows
    )


def test_export_writes_standard_utf8_csv(spark, exports):
    special_chars = ' Žoë, "Z"\\\r\nnext line '
    exports.write(scores(spark, ("replaced", 0)), "games")
    (file,) = Path(
        exports.write(scores(spark, (special_chars, 1), ("", None)), "games")
    ).glob("*.csv")
    with file.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["game", "pts"],
            [special_chars, "1"],
            ["", ""],
        ]
    assert collect_sorted_tuples(exports.read("games", SCHEMA)) == [
        (None, None),
        (special_chars, 1),
    ]


def test_empty_artifact_has_header_and_missing_artifact_reads_as_empty(spark, exports):
    (file,) = Path(exports.write(scores(spark), "games")).glob("*.csv")
    assert file.read_text() == "game,pts\n"
    assert (
        exports.read("games", SCHEMA).count()
        == exports.read("teams", SCHEMA).count()
        == 0
    )


def test_failed_export_leaves_artifact_unchanged(spark, exports):
    exports.write(scores(spark, ("a", 1)), "games")
    with pytest.raises(Exception, match="disk on fire"):
        exports.write(with_failing_task(scores(spark, ("b", 2))), "games")
    assert collect_sorted_tuples(exports.read("games", SCHEMA)) == [("a", 1)]


@pytest.mark.parametrize("name", ["", ".", "..", "../games", "a\\b"])
def test_artifact_name_validation_prevents_path_traversal(
    spark, exports, tmp_path, name
):
    with pytest.raises(ValueError, match="no artifact name"):
        exports.write(scores(spark), name)
    assert not list(tmp_path.iterdir())


def test_nested_columns_are_rejected_by_name_before_writing(spark, exports, tmp_path):
    nested_df = scores(spark).withColumns(
        {"roster": F.array("pts"), "stats": F.struct("pts")}
    )
    with pytest.raises(ValueError, match=r"\['roster', 'stats'\]"):
        exports.write(nested_df, "games")
    assert not list(tmp_path.iterdir())
