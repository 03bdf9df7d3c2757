"""Game searches, schedules, scoreboards and game summaries."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.basketball import (
    clock_seconds,
    location,
    win_loss_aggregates,
    won,
)
from courtledger.operators.rows import join_summary
from courtledger.plans.filters import FILTER_COLUMNS, GameFilter, with_team_attributes
from courtledger.plans.players.lines import PLAYER_GAME_KEY, filter_played_rows
from courtledger.plans.teams.games import (
    GAME_ORDER,
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    paired_lines,
    regular_season,
    team_lines,
    with_team_names,
)
from courtledger.session import checkpoint

# Maps each leader's column prefix to the stat used for ranking.
LEADER_STATS = {"scorer": "pts", "rebounder": "reb", "passer": "ast"}


def _opponent_columns() -> list[Column]:
    return [
        F.col("opponent.team_id").alias("opponent_id"),
        F.col("opponent.pts").alias("opponent_pts"),
    ]


def pivot_home_away(team_games: DataFrame) -> DataFrame:
    """Pivot to one row per game. A side's columns are null unless exactly one row has that location."""

    def get_side_value(side: str, name: str) -> Column:
        on_side = F.col("location") == side
        return F.when(F.count_if(on_side) == 1, F.max(F.when(on_side, F.col(name))))

    game_columns = ("league_id", "season", "game_date")
    return (
        team_lines(team_games, *game_columns, "pts", location().alias("location"))
        .groupBy("game_id")
        .agg(
            *(F.min_by(name, "team_id").alias(name) for name in game_columns),
            get_side_value("Home", "team_id").alias("home_team_id"),
            get_side_value("Road", "team_id").alias("away_team_id"),
            get_side_value("Home", "pts").alias("home_pts"),
            get_side_value("Road", "pts").alias("away_pts"),
            F.count("*").alias("n_rows"),
        )
    )


def find_games(
    team_games: DataFrame, teams: DataFrame, searches: Mapping[str, GameFilter]
) -> DataFrame:
    """Find the team games matching each named search in a single pass, with their opponents."""
    if any(search.last_n_games for search in searches.values()):
        raise ValueError(
            "A search judges each game alone; use GameFilter.games for the last N."
        )
    matched_searches = F.array(
        *(F.when(search.condition(), name) for name, search in searches.items())
    )
    paired_games = paired_lines(team_games, *FILTER_COLUMNS, "pts", "plus_minus")
    return (
        with_team_attributes(paired_games, teams)
        .withColumn("search_name", F.explode(matched_searches))
        .filter(F.col("search_name").isNotNull())
        .select(
            "search_name",
            *TEAM_GAME_KEY,
            "season",
            "game_date",
            "matchup",
            "pts",
            "plus_minus",
            *_opponent_columns(),
        )
    )


def find_player_games(
    box_scores: DataFrame, team_games: DataFrame, min_stats: Mapping[str, int]
) -> DataFrame:
    """Return player appearances that meet every stat minimum, with date, matchup and result."""
    stats = ("pts", "reb", "ast", "plus_minus")
    game_columns = ("game_date", "matchup", "wl")
    for stat, minimum in min_stats.items():
        box_scores = box_scores.filter(F.col(stat) >= minimum)
    min_played = (F.col("seconds") / 60).alias("min_played")
    return (
        filter_played_rows(box_scores, "player_name", *stats)
        .distinct()
        .join(team_lines(team_games, *game_columns), TEAM_GAME_KEY)
        .select(
            *PLAYER_GAME_KEY,
            "player_name",
            *TEAM_SEASON_KEY,
            *game_columns,
            min_played,
            *stats,
        )
    )


def build_scoreboard(
    team_games: DataFrame, teams: DataFrame, game_date: date, day_offset: int = 0
) -> DataFrame:
    """Return one day's team games with each team's record and last meeting with its opponent.

    Opponent pairing is limited to the games these teams played on or before that day.
    """
    date_col = F.col("game_date")
    target_date = game_date + timedelta(days=day_offset)
    scoreboard = team_lines(
        team_games.filter(date_col == target_date),
        "season",
        "league_id",
        "matchup",
        "wl",
        "pts",
    )
    team_history = join_summary(
        team_games.filter(date_col <= target_date),
        scoreboard.select("team_id").distinct(),
        ["team_id"],
        "semi",
    )
    win_loss_records = (
        team_lines(regular_season(team_history), "season", "wl")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*win_loss_aggregates())
    )
    games_to_pair = team_games.join(
        team_history.select("game_id"), "game_id", "left_semi"
    )
    meetings = checkpoint(
        paired_lines(games_to_pair, "game_date", "pts").select(
            *TEAM_GAME_KEY, "game_date", *_opponent_columns()
        )
    )
    last_meetings = (
        meetings.filter(date_col < target_date)
        .groupBy("team_id", "opponent_id")
        .agg(F.max(F.struct(*GAME_ORDER)).alias("last_meeting"))
    )
    return (
        with_team_names(scoreboard, teams)
        .join(meetings.filter(date_col == target_date), TEAM_GAME_KEY, "left")
        .transform(join_summary, last_meetings, ["team_id", "opponent_id"], "left")
        .transform(join_summary, win_loss_records, TEAM_SEASON_KEY, "left")
        .fillna(0, ["w", "l"])
        .select(
            *TEAM_GAME_KEY,
            "league_id",
            "team_name",
            "matchup",
            "wl",
            "pts",
            "opponent_id",
            "opponent_pts",
            "w",
            "l",
            F.col("last_meeting.game_id").alias("last_meeting_id"),
            F.col("last_meeting.game_date").alias("last_meeting_date"),
        )
    )


def get_game_leaders(
    box_scores: DataFrame, group_by: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Return each group's points, rebounds and assists leaders, breaking ties by lowest player ID."""

    def get_leader_value(stat: str, value: Column | str) -> Column:
        sort_key = F.struct(-F.col(stat).cast("bigint"), "player_id")
        return F.min_by(value, F.when(F.col(stat).isNotNull(), sort_key))

    aggregates = []
    for leader, stat in LEADER_STATS.items():
        aggregates.append(get_leader_value(stat, "player_id").alias(f"{leader}_id"))
        if leader == "scorer":
            aggregates.append(
                get_leader_value(stat, F.trim("player_name")).alias(f"{leader}_name")
            )
        aggregates.append(F.max(stat).alias(f"{leader}_{stat}"))
    appearances = box_scores.filter(clock_seconds("min_played").isNotNull())
    return appearances.groupBy(*group_by).agg(*aggregates)


def summarize_games(team_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return the date, teams, score and stat leaders of every game with a winner and a loser."""
    return (
        paired_lines(team_games, "game_date", "wl", "pts")
        .filter(won() & (F.col("opponent.wl") == "L"))
        .select(
            "game_id",
            "game_date",
            F.col("team_id").alias("winner_id"),
            F.col("pts").alias("winner_pts"),
            F.col("opponent.team_id").alias("loser_id"),
            F.col("opponent.pts").alias("loser_pts"),
        )
        .join(get_game_leaders(box_scores), "game_id", "left")
    )
