"""Situational splits for five-man lineups, ranked by performance above expectation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.basketball import GAME_MINUTES, location
from courtledger.operators.rows import join_summary, top_n_per_group
from courtledger.plans.games.clutch import Clutch
from courtledger.plans.games.events import margin_before
from courtledger.plans.lineups.on_court import OnCourtData, compute_lineup_totals
from courtledger.plans.lineups.units import merge_duplicate_lineups, per_48
from courtledger.plans.teams.games import TEAM_GAME_KEY, TEAM_SEASON_KEY, team_lines
from courtledger.session import checkpoint

# Prior weight: each rate is shrunk by adding this many minutes played at exactly the expected rate.
PRIOR_MINUTES = 48

# Standard deviation, in points, of the full-game margin between evenly matched teams.
MARGIN_DEVIATION = 13

CONTEXT_KEY = ["context_set", "context"]


def compute_lineup_splits(
    play_by_play: DataFrame, box_scores: DataFrame, team_games: DataFrame
) -> DataFrame:
    """Compute each lineup's season minutes and plus-minus by location, period and clutch split."""
    period = F.col("period_no")
    quarter = F.when(period.between(1, event.QUARTERS), F.concat(F.lit("Q"), period))
    on_court = OnCourtData.of(
        play_by_play, box_scores, "season", event.margin(), **margin_before()
    )
    context_cols = {
        "Period": quarter.when(period > event.QUARTERS, "OT"),
        "Clutch": F.when(Clutch().applies(), "Clutch").otherwise("Other"),
    }
    return (
        compute_lineup_totals(
            on_court.events.withColumns(context_cols),
            on_court.fives(),
            "season",
            *context_cols,
        )
        .join(
            team_lines(team_games, location().alias("Location")), TEAM_GAME_KEY, "left"
        )
        .unpivot(
            [*TEAM_SEASON_KEY, "group_id", "seconds", "plus_minus"],
            ["Location", "Period", "Clutch"],
            *CONTEXT_KEY,
        )
        .filter(F.col("context").isNotNull())
        .groupBy(*TEAM_SEASON_KEY, *CONTEXT_KEY, "group_id")
        .agg(
            (F.sum("seconds") / 60).alias("min_played"),
            F.sum("plus_minus").alias("plus_minus"),
        )
    )


def _shrunk_residual(expected_per_48: Column) -> Column:
    """Return plus-minus per 48 minutes above expectation, shrunk toward zero for small samples."""
    expected_points = expected_per_48 * F.col("min_played") / GAME_MINUTES
    return per_48(
        F.col("plus_minus") - expected_points, F.col("min_played") + PRIOR_MINUTES
    )


def _compute_context_effects(splits: DataFrame) -> DataFrame:
    """Compute each team's performance in a context relative to its ``context_set`` average."""
    sum_exprs = [F.sum(name).alias(name) for name in ("min_played", "plus_minus")]
    context_set_window = Window.partitionBy(*TEAM_SEASON_KEY, "context_set")
    baseline = per_48(
        F.sum("plus_minus").over(context_set_window),
        F.sum("min_played").over(context_set_window),
    )
    team_totals = splits.groupBy(*TEAM_SEASON_KEY, *CONTEXT_KEY).agg(*sum_exprs)
    return team_totals.select(
        *TEAM_SEASON_KEY,
        *CONTEXT_KEY,
        _shrunk_residual(baseline).alias("context_effect"),
    )


def find_outperforming_lineups(
    splits: DataFrame, lineups: DataFrame, top_n: int = 3, min_minutes: float = 3
) -> DataFrame:
    """Return each team's top outperforming lineups per context of :func:`compute_lineup_splits`.

    A lineup's expected rate is its season rate in the provider's totals (0 if unlisted) plus the
    team-level context effect. Lineups are ranked by ``z_score``, the number of standard errors
    above expectation given the minutes played. A z-score below about 2 may be noise.
    """
    splits = checkpoint(splits)
    season_rates = merge_duplicate_lineups(lineups, "plus_minus").select(
        *TEAM_SEASON_KEY, "group_id", _shrunk_residual(F.lit(0)).alias("season_rate")
    )
    actual = per_48("plus_minus", "min_played")
    z_score = F.col("z_score")
    std_error = MARGIN_DEVIATION * F.sqrt(
        F.try_divide(F.lit(GAME_MINUTES), "min_played")
    )
    rated = (
        splits.filter(F.col("min_played") >= min_minutes)
        .join(season_rates, [*TEAM_SEASON_KEY, "group_id"], "left")
        .transform(
            join_summary,
            _compute_context_effects(splits),
            [*TEAM_SEASON_KEY, *CONTEXT_KEY],
        )
        .withColumn(
            "expected_per_48", F.zeroifnull("season_rate") + F.col("context_effect")
        )
        .withColumn(
            "surplus_per_48", F.round(_shrunk_residual(F.col("expected_per_48")), 9)
        )
        .withColumn(
            "z_score", F.round((actual - F.col("expected_per_48")) / std_error, 9)
        )
    )
    top_lineups = top_n_per_group(
        rated.filter(z_score > 0),
        [*TEAM_SEASON_KEY, *CONTEXT_KEY],
        [z_score.desc(), "group_id"],
        top_n,
    )
    return top_lineups.select(
        *TEAM_SEASON_KEY,
        *CONTEXT_KEY,
        "place",
        "group_id",
        "min_played",
        "plus_minus",
        actual.alias("actual_per_48"),
        "expected_per_48",
        "surplus_per_48",
        std_error.alias("standard_error"),
        z_score,
    )
