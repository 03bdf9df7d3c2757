"""Shared keys and helpers for team game data, with one row per game and team."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.basketball import REGULAR_SEASON, in_season_type

TEAM_GAME_KEY = ["game_id", "team_id"]
TEAM_SEASON_KEY = ["season", "team_id"]
GAME_ORDER = ["game_date", "game_id"]


def regular_season(rows: DataFrame) -> DataFrame:
    """Filter any DataFrame with a ``game_id`` column to regular-season games."""
    return rows.filter(in_season_type(REGULAR_SEASON))


def team_lines(team_games: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``game_id``, ``team_id`` and the given columns, dropping duplicate rows."""
    return team_games.select(*TEAM_GAME_KEY, *columns).distinct()


def paired_lines(team_games: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep games with exactly two distinct rows, adding the opposing row as ``opponent``."""
    deduplicated_df = team_lines(team_games, *columns)
    team_struct = F.struct(*deduplicated_df.drop("game_id").columns)
    games = deduplicated_df.groupBy("game_id").agg(
        F.count("*").alias("n_lines"),
        F.min(team_struct).alias("first"),
        F.max(team_struct).alias("second"),
    )
    team_opponent_pairs = (
        F.struct(F.col(team_col).alias("own"), F.col(opponent_col).alias("opponent"))
        for team_col, opponent_col in (("first", "second"), ("second", "first"))
    )
    return (
        games.filter(F.col("n_lines") == 2)
        .select("game_id", F.inline(F.array(*team_opponent_pairs)))
        .select("game_id", "own.*", "opponent")
    )


def with_team_names(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name`` after ``team_id``; it is null for unmatched teams."""
    insert_index = rows.columns.index("team_id") + 1
    joined_df = rows.join(teams.select("team_id", "team_name"), "team_id", "left")
    return joined_df.select(
        *rows.columns[:insert_index], "team_name", *rows.columns[insert_index:]
    )
