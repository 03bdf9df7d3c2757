"""Player season and career statistics. A traded player has one season row per team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import per_row, total
from courtledger.functions.basketball import (
    PERCENTAGES,
    POSSESSION_STATS,
    percentage,
    possessions_x100,
    win_loss_aggregates,
    season_type,
)
from courtledger.operators.ranking import with_ranks
from courtledger.plans.players.lines import (
    ROSTER_KEY,
    with_team_and_game_totals,
    minutes,
    deduplicate_played_rows,
    roster,
    aggregate_player_stats,
)
from courtledger.plans.scaling import PER_GAME, PER_MODES, SCALED_STATS, scale_to_modes
from courtledger.plans.teams.games import TEAM_GAME_KEY, team_lines
from courtledger.plans.teams.seasons import AVERAGED_STATS, SHOOTING_STATS
from courtledger.session import checkpoint

# Ten or more in two of these is a double-double, in three a triple-double.
DOUBLE_DOUBLE_STATS = ("pts", "reb", "ast", "stl", "blk")

_MAIN_STATS = ("pts", "reb", "ast")


def compute_season_stats(box_scores: DataFrame, team_games: DataFrame) -> DataFrame:
    """Compute records, per-game averages, shooting percentages, and double- and triple-doubles."""
    double_digit_count = sum(
        F.when(F.col(stat) >= 10, 1).otherwise(0) for stat in DOUBLE_DOUBLE_STATS
    )
    return (
        deduplicate_played_rows(
            box_scores, *AVERAGED_STATS, *SHOOTING_STATS, by=TEAM_GAME_KEY
        )
        .join(team_lines(team_games, "wl"), TEAM_GAME_KEY, "left")
        .groupBy(*ROSTER_KEY)
        .agg(
            *win_loss_aggregates(),
            (minutes() / F.count("*")).alias("min_played"),
            *map(per_row, AVERAGED_STATS),
            *map(percentage, PERCENTAGES),
            F.count_if(double_digit_count >= 2).alias("dd2"),
            F.count_if(double_digit_count >= 3).alias("td3"),
        )
    )


def compute_per_mode_stats(
    box_scores: DataFrame,
    modes: Sequence[str] = PER_MODES,
    stats: Sequence[str] = SCALED_STATS,
) -> DataFrame:
    """Scale season totals to each of the ``modes``, with one row per ``per_mode``.

    A player is credited with the team's possessions in proportion to their time on court.
    """
    required_cols = list(dict.fromkeys([*stats, *POSSESSION_STATS]))
    season_totals = (
        with_team_and_game_totals(
            box_scores, required_cols, {"team_possessions": possessions_x100()}
        )
        .groupBy(*ROSTER_KEY)
        .agg(
            F.count("*").alias("gp"),
            minutes(),
            total(F.col("floor_share") * F.col("team_possessions") / 100).alias(
                "possessions"
            ),
            *(F.sum(stat).alias(stat) for stat in stats),
        )
    )
    return scale_to_modes(season_totals, ROSTER_KEY, stats, modes)


def rank_season_stats(box_scores: DataFrame) -> DataFrame:
    """Compute the main averages and rank them within each season, across all leagues."""
    season_stats = (
        deduplicate_played_rows(box_scores, *_MAIN_STATS, "fgm", "fga")
        .groupBy(*ROSTER_KEY)
        .agg(F.count("*").alias("gp"), *map(per_row, _MAIN_STATS), percentage("fg_pct"))
    )
    measures = [*_MAIN_STATS, "fg_pct"]
    return with_ranks(
        checkpoint(season_stats), ["season"], ["player_id", "team_id"], measures
    )


def compute_career_totals(box_scores: DataFrame) -> DataFrame:
    """Aggregate by player and season type, with one row per season and a ``Career`` rollup row."""
    career_key = ["player_id", "season_type"]
    return (
        deduplicate_played_rows(box_scores, *_MAIN_STATS, "fgm", "fga")
        .withColumn("season_type", season_type())
        .filter(F.col("season_type").isNotNull())
        .groupingSets([[*career_key, "season"], career_key], *career_key, "season")
        .agg(
            (F.grouping("season") == 1).alias("is_career"),
            F.count("*").alias("gp"),
            F.count_distinct("team_id").alias("n_teams"),
            minutes(),
            *(total(stat).alias(stat) for stat in _MAIN_STATS),
            per_row("pts").alias("pts_per_game"),
            percentage("fg_pct"),
        )
        .fillna({"season": "Career"})
        .select(
            *career_key,
            "is_career",
            "season",
            "gp",
            "n_teams",
            "min_played",
            *_MAIN_STATS,
            "pts_per_game",
            "fg_pct",
        )
    )


def compute_career_per_mode_stats(
    box_scores: DataFrame, modes: Sequence[str] = (PER_GAME, "Per36")
) -> DataFrame:
    """Scale the main stats from :func:`compute_career_totals`, with one row per ``per_mode``."""
    key_cols = ["player_id", "season_type", "is_career", "season"]
    return scale_to_modes(
        compute_career_totals(box_scores), key_cols, _MAIN_STATS, modes
    )


def estimate_scoring_percentiles(
    box_scores: DataFrame,
    players: DataFrame,
    min_minutes: float = 60,
    percentiles: Sequence[int] = (25, 50, 90),
) -> DataFrame:
    """Compute approximate percentiles of points per 36 minutes by position and age.

    Percentiles and ``n_players`` come from mergeable sketches of bounded size, with a rank error
    of about 0.1% and a distinct count error of about 0.5%.
    """
    valid_players = players.filter(
        F.col("player_position").isNotNull() & F.col("age").between(0, 100)
    )
    pts_per_36 = 36 * F.col("pts") / F.col("min_played")
    estimates = F.percentile_approx(pts_per_36, [p / 100 for p in percentiles], 1_000)
    return (
        aggregate_player_stats(box_scores, ROSTER_KEY, "pts")
        .filter(F.col("min_played") >= min_minutes)
        .join(roster(valid_players, "player_position", "age"), ROSTER_KEY)
        .groupBy("player_position", F.floor("age").cast("int").alias("age_years"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("player_id", 15)).alias("n_players"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )
