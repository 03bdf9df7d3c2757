"""Duplicate key checks and referential integrity checks for games, players and teams."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import sum_if
from courtledger.operators.rows import flag_matches, union_by_name
from courtledger.sources.dataset import Dataset


class AuditSpec(NamedTuple):
    """A table's unique key within a season, and its foreign keys to games, players and teams."""

    key: tuple[str, ...]
    links: dict[str, str]


AUDIT_SPECS = {
    "team_games": AuditSpec(
        ("game_id", "team_id"), {"game": "game_id", "team": "team_id"}
    ),
    "box_scores": AuditSpec(
        ("game_id", "player_id"),
        {"game": "game_id", "player": "player_id", "team": "team_id"},
    ),
    "play_by_play": AuditSpec(
        ("game_id", "eventnum"),
        {"game": "game_id", "player": "player1_id", "team": "player1_team_id"},
    ),
    "players": AuditSpec(("player_id", "team_id"), {"team": "team_id"}),
    "player_tracking": AuditSpec(
        ("player_id", "team_id", "pt_measure_type"),
        {"player": "player_id", "team": "team_id"},
    ),
    "lineups": AuditSpec(("group_id", "team_id"), {"team": "team_id"}),
}

_REFERENCE_TARGETS = ("game", "player", "team")
_COUNT_COLUMNS = ("n_rows", "n_keys", "repeated_keys")


def _foreign_key(target: str, column: str) -> Column:
    """Build a struct of the referenced entity type and string ID. Player IDs are scoped by season."""
    target_id = F.col(column).cast("string")
    if target == "player":
        target_id = F.concat(target_id, F.lit(" in "), "season")
    return F.struct(F.lit(target).alias("target"), target_id.alias("target_id"))


def _count_by_foreign_key(table_name: str, df: DataFrame) -> DataFrame:
    """Pre-aggregate a table's counts by foreign key, so lookups run per key rather than per row."""
    key_cols, foreign_keys = AUDIT_SPECS[table_name]
    return (
        df.groupBy("season", *dict.fromkeys([*key_cols, *foreign_keys.values()]))
        .agg(F.count("*").alias("copies"))
        .select(
            "season",
            "copies",
            F.inline(F.array(*(_foreign_key(*fk) for fk in foreign_keys.items()))),
        )
        .groupBy(F.lit(table_name).alias("artifact"), "season", "target", "target_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        )
    )


def audit_keys(dataset: Dataset) -> DataFrame:
    """Count rows, keys, duplicate keys and orphaned rows per table and season."""
    known_keys_df = union_by_name(
        df.select(_foreign_key(target, f"{target}_id").alias("link")).select("link.*")
        for target, df in zip(
            _REFERENCE_TARGETS, (dataset.team_games, dataset.players, dataset.teams)
        )
    )
    fk_counts_df = union_by_name(
        _count_by_foreign_key(name, getattr(dataset, name)) for name in AUDIT_SPECS
    )
    target = F.col("target")
    is_orphan = F.col("target_id").isNotNull() & ~F.col("is_known")
    return (
        flag_matches(fk_counts_df, known_keys_df, ["target", "target_id"], "is_known")
        .groupBy("artifact", "season")
        .agg(
            # Every table has a team foreign key, so summing over it counts each row exactly once.
            *(
                sum_if(target == "team", count_col).alias(count_col)
                for count_col in _COUNT_COLUMNS
            ),
            *(
                sum_if(is_orphan & (target == name), "n_rows").alias(f"unknown_{name}")
                for name in _REFERENCE_TARGETS
            ),
        )
    )
