"""Player value metrics: box plus-minus and wins above replacement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import total
from courtledger.functions.basketball import is_loss, win_loss_aggregates, won
from courtledger.operators.linear_models import LinearModel, fit_least_squares
from courtledger.operators.rows import join_summary, top_n_per_group
from courtledger.plans.payloads.pulls import LEAGUE_SEASON_KEY
from courtledger.plans.players.lines import (
    PLAYER_SEASON_KEY,
    ROSTER_KEY,
    minutes,
    deduplicate_played_rows,
    roster,
    aggregate_player_stats,
)
from courtledger.plans.teams.games import TEAM_GAME_KEY, TEAM_SEASON_KEY, team_lines

FEATURES = ("pts", "fga", "fta", "oreb", "dreb", "ast", "stl", "blk", "tov", "pf")
MIN_MINUTES = 100

_RATE_STATS = (*FEATURES, "plus_minus")

# Players averaging fewer minutes per game than this are considered replacement level.
RESERVE_MINUTES_PER_GAME = 15

# Conventional values, used as fallbacks when there is insufficient data.
DEFAULT_REPLACEMENT_LEVEL = -1.5
DEFAULT_POINTS_PER_WIN = 30.0


def _sum_columns(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def _per_36(totals: DataFrame) -> DataFrame:
    rates = {name: 36 * F.try_divide(name, "min_played") for name in _RATE_STATS}
    return totals.withColumns(rates).withColumnRenamed(
        "plus_minus", "plus_minus_per_36"
    )


def compute_season_rates(box_scores: DataFrame) -> DataFrame:
    """Compute per-36-minute ``FEATURES`` and plus-minus for player seasons with at least ``MIN_MINUTES``."""
    totals = aggregate_player_stats(box_scores, PLAYER_SEASON_KEY, *_RATE_STATS)
    return _per_36(totals.filter(F.col("min_played") >= MIN_MINUTES))


def fit_box_plus_minus(rates: DataFrame) -> LinearModel:
    """Regress plus-minus on ``FEATURES``, weighted by minutes, using rows with at least ``MIN_MINUTES``."""
    columns = {"label": F.col("plus_minus_per_36"), "weight": F.col("min_played")}
    training_data = rates.filter(F.col("min_played") >= MIN_MINUTES).withColumns(
        columns
    )
    return fit_least_squares(training_data, FEATURES)


def estimate_points_per_win(team_games: DataFrame) -> float:
    """Estimate the season point differential per additional win using least squares."""
    team_seasons = (
        team_lines(team_games.filter(won() | is_loss()), "season", "wl", "plus_minus")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*win_loss_aggregates(), total("plus_minus").cast("double").alias("margin"))
    )
    margin = F.col("margin")
    wins_above_average = (F.col("w") - F.col("l")) / 2
    sum_squares, sum_products = team_seasons.agg(
        total(margin * margin), total(margin * wins_above_average)
    ).first()
    return sum_squares / sum_products if sum_products > 0 else DEFAULT_POINTS_PER_WIN


def _estimate_replacement_levels(ratings: DataFrame) -> DataFrame:
    """Estimate reserves' minutes-weighted box plus-minus per league season, shrunk toward the default."""
    reserve_minutes = F.when(
        F.col("min_played") < RESERVE_MINUTES_PER_GAME * F.col("gp"),
        F.col("min_played"),
    )
    weighted_sum = (
        total(reserve_minutes * F.col("box_plus_minus"))
        + MIN_MINUTES * DEFAULT_REPLACEMENT_LEVEL
    )
    replacement_level = weighted_sum / (total(reserve_minutes) + MIN_MINUTES)
    return ratings.groupBy(*LEAGUE_SEASON_KEY).agg(
        replacement_level.alias("replacement_level")
    )


def compute_league_rates(box_scores: DataFrame, team_games: DataFrame) -> DataFrame:
    """Compute per-36-minute rates by player, season and the league in which the games were played.

    Unlike :func:`compute_season_rates`, this does not apply the ``MIN_MINUTES`` threshold.
    ``team_id`` is the player's most recent team in that league season.
    """
    return _per_36(
        deduplicate_played_rows(box_scores, *_RATE_STATS, by=TEAM_GAME_KEY)
        .join(team_lines(team_games, "league_id", "game_date", "wl"), TEAM_GAME_KEY)
        .groupBy(*LEAGUE_SEASON_KEY, "player_id", "team_id")
        .agg(
            F.max("game_date").alias("last_date"),
            *win_loss_aggregates(),
            *_sum_columns("seconds", *_RATE_STATS),
        )
        .groupBy(*LEAGUE_SEASON_KEY, "player_id")
        .agg(
            F.max_by("team_id", F.struct("last_date", "team_id")).alias("team_id"),
            minutes(),
            *_sum_columns("gp", "w", "l", *_RATE_STATS),
        )
        .filter(F.col("min_played") > 0)
    )


def rank_award_candidates(
    rates: DataFrame,
    team_games: DataFrame,
    players: DataFrame,
    model: LinearModel,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` players per league season by wins above replacement.

    ``rates`` is the output of :func:`compute_league_rates`. Wins added is box plus-minus above the
    league season's replacement level, scaled by minutes played and divided by points per win.
    """
    ratings = rates.withColumn("box_plus_minus", model.value())
    bpm_above_replacement = F.col("box_plus_minus") - F.col("replacement_level")
    wins_added = (
        bpm_above_replacement
        * F.col("min_played")
        / 36
        / estimate_points_per_win(team_games)
    )
    candidates = join_summary(
        ratings, _estimate_replacement_levels(ratings), LEAGUE_SEASON_KEY
    ).withColumn("wins_added", F.round(wins_added, 6))
    return (
        top_n_per_group(
            candidates, LEAGUE_SEASON_KEY, [F.desc("wins_added"), "player_id"], top_n
        )
        .join(roster(players, "player_name", "player_position"), ROSTER_KEY, "left")
        .select(
            *LEAGUE_SEASON_KEY,
            "place",
            "player_id",
            "player_name",
            "player_position",
            "team_id",
            "gp",
            "w",
            "l",
            "min_played",
            "box_plus_minus",
            "replacement_level",
            "wins_added",
        )
    )
