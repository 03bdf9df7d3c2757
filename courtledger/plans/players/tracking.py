"""Player tracking metrics: speed, distance, touches and passing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import (
    finite_or_null,
    is_finite,
    ratio_of_sums,
    weighted_mean,
)
from courtledger.functions.text import matches
from courtledger.plans.players.lines import ROSTER_KEY, roster
from courtledger.plans.scaling import PER_GAME, scale_to_modes
from courtledger.plans.teams.games import TEAM_SEASON_KEY, with_team_names

SPEED_DISTANCE = "SpeedDistance"
POSSESSIONS = "Possessions"
PASSING = "Passing"

# Metric columns included in the wide table, by measure type.
WIDE_COLUMNS = {
    SPEED_DISTANCE: ("dist_miles", "avg_speed"),
    POSSESSIONS: ("touches", "time_of_poss", "elbow_touches"),
    PASSING: ("passes_made", "passes_received"),
}


def get_measure_rows(
    tracking: DataFrame, measure_type: str, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` for one measure type, with one row per player, season and team."""
    return roster(tracking.filter(F.col("pt_measure_type") == measure_type), *columns)


def _pivot_measures(
    tracking: DataFrame, columns: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Pivot to one row per player, season and team, using ``max`` to tolerate duplicate rows."""
    measure_type = F.col("pt_measure_type")
    measure_type_count = sum(
        F.max((measure_type == name).cast("int")) for name in columns
    )
    metrics = (
        F.max(F.when(measure_type == name, F.col(column))).alias(column)
        for name in columns
        for column in columns[name]
    )
    filtered_df = tracking.filter(measure_type.isin(*columns))
    return filtered_df.groupBy(*ROSTER_KEY).agg(
        *metrics, measure_type_count.alias("measure_types")
    )


def _position() -> Column:
    return F.coalesce("player_position", F.lit("Unknown")).alias("player_position")


def _is_positive(col_name: str) -> Column:
    return is_finite(col_name) & (F.col(col_name) > 0)


def build_wide_table(players: DataFrame, tracking: DataFrame) -> DataFrame:
    """Left join the roster to the pivoted tracking metrics; missing measure types yield nulls."""
    return (
        roster(players, "player_name", "player_position")
        .join(
            _pivot_measures(tracking, WIDE_COLUMNS),
            ["player_id", "season", "team_id"],
            "left",
        )
        .fillna({"measure_types": 0})
    )


def scaled_table(
    tracking: DataFrame, modes: Sequence[str] = (PER_GAME, "Per36")
) -> DataFrame:
    """Scale each measure type's totals to each of the ``modes``, with one row per ``per_mode``."""
    total_cols = (
        "dist_miles",
        "touches",
        "time_of_poss",
        "passes_made",
        "passes_received",
    )
    metrics = (finite_or_null(name).alias(name) for name in ("min_played", *total_cols))
    player_totals = roster(tracking, "pt_measure_type", "gp", *metrics)
    return scale_to_modes(
        player_totals, [*ROSTER_KEY, "pt_measure_type"], total_cols, modes
    )


def aggregate_by_team(tracking: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute total distances and minutes-weighted average speed per team and season."""
    sum_cols = ("min_played", "dist_miles", "dist_miles_off", "dist_miles_def")
    metrics = (finite_or_null(name).alias(name) for name in (*sum_cols, "avg_speed"))
    team_stats = (
        get_measure_rows(tracking, SPEED_DISTANCE, *metrics)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("n_players"),
            *(F.sum(name).alias(name) for name in sum_cols),
            weighted_mean("avg_speed", "min_played"),
        )
    )
    return with_team_names(team_stats, teams)


def compare_speed_year_over_year(tracking: DataFrame) -> DataFrame:
    """Compare each player's speed with the immediately preceding season, if they played in it."""
    start_year = F.substring("season", 1, 4).try_cast("int")
    end_year = F.substring("season", 6, 2).try_cast("int")
    is_valid_season = matches(F.col("season"), r"\d{4}-\d\d") & (
        (start_year + 1) % 100 == end_year
    )
    prior_season_window = (
        Window.partitionBy("player_id").orderBy(start_year).rangeBetween(-1, -1)
    )
    return (
        get_measure_rows(tracking, SPEED_DISTANCE, "min_played", "avg_speed")
        .filter(
            is_valid_season & _is_positive("min_played") & _is_positive("avg_speed")
        )
        .groupBy("player_id", "season")
        .agg(
            F.sum("min_played").alias("min_played"),
            weighted_mean("avg_speed", "min_played"),
        )
        .withColumn("previous_speed", F.max("avg_speed").over(prior_season_window))
        .withColumn("speed_ratio", F.try_divide("avg_speed", "previous_speed"))
    )


def compute_defense_correlation(
    players: DataFrame, tracking: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Correlate defensive miles per 36 minutes with defensive rating, by season and position."""
    valid_tracking = tracking.filter(
        is_finite("dist_miles_def") & _is_positive("min_played")
    )
    distance = F.try_divide(36 * F.col("dist_miles_def"), "min_played").alias(
        "distance"
    )
    # Floating-point error can give a constant column a tiny variance, so compare min and max.
    is_defined = (
        (F.count("*") >= min_pairs)
        & (F.min("distance") < F.max("distance"))
        & (F.min("def_rating") < F.max("def_rating"))
    )
    stddev_product = F.stddev_pop("distance") * F.stddev_pop("def_rating")
    pearson = F.try_divide(F.covar_pop("distance", "def_rating"), stddev_product)
    return (
        roster(players.filter(is_finite("def_rating")), _position(), "def_rating")
        .join(get_measure_rows(valid_tracking, SPEED_DISTANCE, distance), ROSTER_KEY)
        .groupBy("season", "player_position")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("distance").alias("mean_distance"),
            F.avg("def_rating").alias("mean_def_rating"),
            F.when(is_defined, pearson).alias("correlation"),
        )
    )


def compute_touch_profile(
    players: DataFrame, tracking: DataFrame, min_touches: int = 10
) -> DataFrame:
    """Compute touches per pass, points per elbow touch and the top elbow scorer by position."""
    columns = {
        POSSESSIONS: ("touches", "elbow_touches", "elbow_touch_pts"),
        PASSING: ("passes_made",),
    }
    touch_stats = _pivot_measures(tracking, columns).dropna(
        subset=["touches", "passes_made"]
    )
    pts_per_elbow_touch = F.try_divide(F.zeroifnull("elbow_touch_pts"), "elbow_touches")
    sort_key = F.when(
        F.col("elbow_touches") >= min_touches,
        F.struct(-pts_per_elbow_touch, "player_id"),
    )
    return (
        roster(players, _position())
        .join(touch_stats, ROSTER_KEY)
        .groupBy("season", "player_position")
        .agg(
            F.count("*").alias("n_rows"),
            ratio_of_sums("touches", "passes_made").alias("touches_per_pass"),
            ratio_of_sums("elbow_touch_pts", "elbow_touches").alias(
                "pts_per_elbow_touch"
            ),
            F.min_by("player_id", sort_key).alias("best_player_id"),
        )
    )
