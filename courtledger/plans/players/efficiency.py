"""Advanced player efficiency metrics and comparisons with position averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import ratio_of_sums
from courtledger.functions.basketball import (
    effective_fg_pct,
    plays_x100,
    true_shooting_pct,
)
from courtledger.operators.rows import join_summary
from courtledger.plans.players.lines import (
    ROSTER_KEY,
    with_team_and_game_totals,
    minutes,
    roster,
    aggregate_player_stats,
)
from courtledger.session import checkpoint

_COMPARISON_STATS = ("pts", "reb", "ast", "stl", "blk", "tov")


def compute_advanced_stats(box_scores: DataFrame) -> DataFrame:
    """Compute season shooting efficiency, usage, assist and rebound rates, and scoring breakdown.

    On-court totals are estimated per game, as the fraction of the game the player was on court
    multiplied by the team or game total.
    """
    stats = ("pts", "fgm", "fga", "fg3m", "ftm", "fta", "reb", "ast", "tov")
    team_sums = {"team_plays": plays_x100(), "team_fgm": F.col("fgm")}
    game_sums = {"game_reb": F.col("reb")}

    def estimate_on_court_total(name: str) -> Column:
        return F.sum(F.col("floor_share") * F.col(name)).alias(name)

    # Round so that floating-point error cannot turn a zero difference into a tiny divisor.
    teammate_fgm = F.round(F.col("team_fgm") - F.col("fgm"), 12)
    return (
        with_team_and_game_totals(box_scores, stats, team_sums, game_sums)
        .groupBy(*ROSTER_KEY)
        .agg(
            F.count("*").alias("gp"),
            minutes(),
            *(F.sum(stat).alias(stat) for stat in stats),
            *map(estimate_on_court_total, team_sums | game_sums),
        )
        .select(
            *ROSTER_KEY,
            "gp",
            "min_played",
            effective_fg_pct().alias("efg_pct"),
            true_shooting_pct().alias("ts_pct"),
            F.try_divide("ast", "tov").alias("ast_tov"),
            F.try_divide(plays_x100(), "team_plays").alias("usg_pct"),
            F.when(teammate_fgm > 0, F.try_divide("ast", teammate_fgm)).alias(
                "ast_pct"
            ),
            F.try_divide("reb", "game_reb").alias("reb_pct"),
            F.try_divide(3 * F.col("fg3m"), "pts").alias("pct_pts_3pt"),
            F.try_divide("ftm", "pts").alias("pct_pts_ft"),
        )
    )


def compare_to_position(box_scores: DataFrame, players: DataFrame) -> DataFrame:
    """Compare each player's per-36-minute stats with their position's average for the season."""
    position_key = ["season", "player_position"]
    player_totals = checkpoint(
        aggregate_player_stats(box_scores, ROSTER_KEY, *_COMPARISON_STATS)
        .filter(F.col("min_played") > 0)
        .join(
            roster(players.dropna(subset="player_position"), "player_position"),
            ROSTER_KEY,
        )
    )
    position_rates = player_totals.groupBy(*position_key).agg(
        *(
            (36 * ratio_of_sums(stat, "min_played")).alias(f"position_{stat}")
            for stat in _COMPARISON_STATS
        )
    )
    player_rates = {
        stat: 36 * F.col(stat) / F.col("min_played") for stat in _COMPARISON_STATS
    }
    stat_columns = (
        name for stat in _COMPARISON_STATS for name in (stat, f"position_{stat}")
    )
    return (
        player_totals.withColumns(player_rates)
        .transform(join_summary, position_rates, position_key)
        .select(*ROSTER_KEY, "player_position", "min_played", *stat_columns)
    )
