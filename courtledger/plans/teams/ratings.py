"""Team ratings: per-possession efficiency and opponent-adjusted strength."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import ratio_of_sums, weighted_mean
from courtledger.functions.basketball import (
    is_loss,
    pace,
    plays_x100,
    possessions_x100,
    won,
)
from courtledger.operators.ridge import fit_sparse_ridge
from courtledger.operators.rows import join_summary
from courtledger.plans.teams.games import TEAM_SEASON_KEY, paired_lines
from courtledger.session import checkpoint

RATING_TOLERANCE = 0.001

_INDEX_SOURCE_COLUMNS = {
    "pace_index": "pace",
    "off_index": "off_rating",
    "def_index": "def_rating",
}


def _is_same_season() -> Column:
    return F.col("season") == F.col("opponent.season")


def _margin() -> Column:
    return F.col("pts").cast("bigint") - F.col("opponent.pts")


def compute_pace_and_efficiency(team_games: DataFrame) -> DataFrame:
    """Compute team pace and ratings per 100 possessions, plus their ratios to the season mean.

    A game's possessions are the mean of both teams' estimates, so both rows must be complete.
    """
    is_complete = F.col("pts").isNotNull() & (F.col("min_played") > 0)
    possession_estimate = F.when(is_complete, possessions_x100()).alias("estimate")
    combined_estimate = F.col("estimate") + F.col("opponent.estimate")
    possessions = F.sum(combined_estimate) / 200
    team_stats = (
        paired_lines(team_games, "season", "pts", "min_played", possession_estimate)
        .filter(combined_estimate > 0)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("gp"),
            pace(possessions, F.sum("min_played")).alias("pace"),
            (100 * F.sum("pts") / possessions).alias("off_rating"),
            (100 * F.sum("opponent.pts") / possessions).alias("def_rating"),
            (100 * F.sum(_margin()) / possessions).alias("net_rating"),
        )
    )
    season_means = team_stats.groupBy("season").agg(
        *(
            F.avg(source_col).alias(name)
            for name, source_col in _INDEX_SOURCE_COLUMNS.items()
        )
    )
    indexes = {
        name: F.try_divide(source_col, name)
        for name, source_col in _INDEX_SOURCE_COLUMNS.items()
    }
    return join_summary(team_stats, season_means, ["season"]).withColumns(indexes)


def compute_four_factors(team_games: DataFrame) -> DataFrame:
    """Compute team and opponent shooting, free throw, turnover and offensive rebound rates."""
    stats = ["pts", "fgm", "fga", "fg3m", "fta", "oreb", "dreb", "tov"]

    def build_factor_aggs(
        qualifier: str, other_qualifier: str, output_prefix: str
    ) -> list[Column]:
        cols = {name: F.col(f"{qualifier}{name}") for name in (*stats, "plays")}
        metrics = {
            "pts": F.avg(cols["pts"]),
            "efg_pct": ratio_of_sums(cols["fgm"] + 0.5 * cols["fg3m"], cols["fga"]),
            "fta_rate": ratio_of_sums(cols["fta"], cols["fga"]),
            "tov_pct": 100 * ratio_of_sums(cols["tov"], cols["plays"]),
            "oreb_pct": ratio_of_sums(
                cols["oreb"], cols["oreb"] + F.col(f"{other_qualifier}dreb")
            ),
        }
        return [
            metric.alias(f"{output_prefix}{name}") for name, metric in metrics.items()
        ]

    return (
        paired_lines(
            team_games.fillna(0, stats), "season", *stats, plays_x100().alias("plays")
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("gp"),
            *build_factor_aggs(
                qualifier="", other_qualifier="opponent.", output_prefix=""
            ),
            *build_factor_aggs(
                qualifier="opponent.", other_qualifier="", output_prefix="opp_"
            ),
        )
    )


def compute_schedule_strength(team_games: DataFrame) -> DataFrame:
    """Compute each team's win percentage and net rating, and its opponents' game-weighted means."""
    filled_df = team_games.fillna(0, ["pts", "fga", "fta", "oreb", "tov"])
    opponent_result = F.col("opponent.wl")
    has_valid_result = (won() & (opponent_result == "L")) | (
        is_loss() & (opponent_result == "W")
    )
    series = checkpoint(
        paired_lines(
            filled_df, "season", "wl", "pts", possessions_x100().alias("estimate")
        )
        .filter(has_valid_result & _is_same_season())
        .groupBy(*TEAM_SEASON_KEY, F.col("opponent.team_id").alias("opponent_id"))
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(won()).alias("wins"),
            F.sum(_margin()).alias("margin"),
            F.sum("estimate").alias("estimate"),
        )
    )
    possessions = F.sum("estimate") / 100
    strength_metrics = {
        "w_pct": F.sum("wins") / F.sum("meetings"),
        "net_rating": F.when(
            possessions > 0, F.try_divide(100 * F.sum("margin"), possessions)
        ),
    }
    opponent_stats = series.groupBy(
        "season", F.col("team_id").alias("opponent_id")
    ).agg(*(metric.alias(f"opp_{name}") for name, metric in strength_metrics.items()))
    return (
        join_summary(series, opponent_stats, ["season", "opponent_id"])
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum("meetings").alias("gp"),
            *(metric.alias(name) for name, metric in strength_metrics.items()),
            *(weighted_mean(f"opp_{name}", "meetings") for name in strength_metrics),
        )
    )


def compute_opponent_adjusted_ratings(
    team_games: DataFrame, tolerance: float = RATING_TOLERANCE
) -> DataFrame:
    """Compute each team's scoring margin adjusted for its opponents' ratings.

    Ratings are fitted by ridge regression (penalty 1), treating each game's margin as the
    difference between the two teams' ratings. Equivalently, a rating is the mean of margin plus
    opponent rating over the team's games and one pseudo-observation: a tie with an average team.
    """
    team_margins = checkpoint(
        paired_lines(team_games, "season", "league_id", "pts")
        .filter(_is_same_season() & _margin().isNotNull())
        .select(
            *TEAM_SEASON_KEY,
            "league_id",
            F.col("opponent.team_id").alias("opponent_id"),
            _margin().alias("margin"),
        )
    )
    observations = team_margins.filter(F.col("team_id") < F.col("opponent_id")).select(
        F.col("season").alias("problem"),
        F.col("league_id").alias("cluster"),
        F.create_map("team_id", F.lit(1.0), "opponent_id", F.lit(-1.0)).alias("terms"),
        F.lit(1.0).alias("weight"),
        F.col("margin").alias("target"),
    )
    ratings = fit_sparse_ridge(observations, penalty=1.0, tolerance=tolerance).toDF(
        *TEAM_SEASON_KEY, "rating"
    )
    return (
        team_margins.groupBy(*TEAM_SEASON_KEY)
        .agg(F.count("*").alias("gp"), F.avg("margin").alias("mean_margin"))
        .join(ratings, TEAM_SEASON_KEY)
    )
