"""Chronological player game logs, combined across all of a player's teams in a season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import per_row
from courtledger.functions.basketball import clock_seconds, is_starter, percentage
from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.running import (
    UNBOUNDED_FRAME,
    RunningAggregate,
    running_count,
    running_max,
    running_total,
    with_running_aggregates,
)
from courtledger.plans.players.lines import (
    PLAYER_SEASON_KEY,
    ROSTER_KEY,
    filter_played_rows,
    roster,
)
from courtledger.plans.teams.games import GAME_ORDER, TEAM_GAME_KEY, team_lines


def _with_running_stats(
    box_scores: DataFrame,
    stats: Sequence[str],
    schedule: DataFrame,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Join played rows to the schedule, deduplicate, and add ``game_no`` and ``aggregates``."""
    return with_running_aggregates(
        filter_played_rows(box_scores, *stats, "fgm", "fga").join(
            schedule, TEAM_GAME_KEY
        ),
        ["player_id", "season"],
        GAME_ORDER,
        {"game_no": running_count(), **aggregates},
        hot=HotGroups.among(box_scores, PLAYER_SEASON_KEY),
    )


def game_log(
    box_scores: DataFrame, team_games: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Return stats and details for each scheduled game a player played, numbered per season."""
    stats = ("pts", "reb", "ast", "plus_minus")
    game_columns = ("game_date", "matchup", "wl")
    player_columns = ("player_name", "player_position")
    player_games = _with_running_stats(
        box_scores, stats, team_lines(team_games, *game_columns)
    )
    return (
        player_games.join(
            teams.select("team_id", "team_abbreviation"), "team_id", "left"
        )
        .join(roster(players, *player_columns), ROSTER_KEY, "left")
        .select(
            "player_id",
            "game_id",
            "season",
            "team_id",
            F.col("game_no").cast("int"),
            *game_columns,
            "team_abbreviation",
            *player_columns,
            (F.col("seconds") / 60).alias("min_played"),
            *stats,
            F.try_divide("fgm", "fga").alias("fg_pct"),
        )
    )


def compute_recent_form(
    box_scores: DataFrame, team_games: DataFrame, last_n: int = 5
) -> DataFrame:
    """Average each player's last ``last_n`` games of a season and add season points per game."""
    stats = ("pts", "reb", "ast")
    player_games = _with_running_stats(
        box_scores,
        stats,
        team_lines(team_games, "game_date"),
        season_games=running_count(span=UNBOUNDED_FRAME),
        season_total=running_total(F.col("pts"), UNBOUNDED_FRAME),
    )
    return (
        player_games.filter(F.col("game_no") > F.col("season_games") - last_n)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("gp"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            *map(per_row, stats),
            percentage("fg_pct"),
            F.max(F.col("season_total") / F.col("season_games")).alias("season_pts"),
        )
    )


def availability(box_scores: DataFrame, team_games: DataFrame) -> DataFrame:
    """Compute each player's share of listed games played and longest streak of missed games."""
    game_no = F.col("game_no")
    played = F.col("played")
    listed_games = box_scores.select(
        "game_id",
        *ROSTER_KEY,
        clock_seconds("min_played").isNotNull().alias("played"),
        is_starter().alias("started"),
    )
    player_games = with_running_aggregates(
        listed_games.join(team_lines(team_games, "game_date"), TEAM_GAME_KEY),
        ["player_id", "season"],
        GAME_ORDER,
        {"game_no": running_count()},
        {"last_played": running_max(F.when(played, game_no).otherwise(0))},
        hot=HotGroups.among(box_scores, PLAYER_SEASON_KEY),
    )
    return player_games.groupBy(*PLAYER_SEASON_KEY).agg(
        F.count("*").alias("listed"),
        F.count_if(played).alias("gp"),
        F.count_if(played & F.col("started")).alias("starts"),
        (F.count_if(played) / F.count("*")).alias("availability"),
        F.max(game_no - F.col("last_played")).alias("longest_absence"),
    )
