"""Model expected points per possession from the start type and the offensive team."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import ratio_of_sums, total
from courtledger.operators.rows import union_by_name
from courtledger.plans.games.possessions import POSSESSION_KEY, get_possession_events
from courtledger.session import checkpoint, run_concurrently
from courtledger.sources.literals import literal_dataframe
from courtledger.sources.table import Table

# The event type that ended the previous possession, or 0 at the start of a period.
START_TYPES = (0, *event.SHOTS, event.FREE_THROW, event.TURNOVER)

# Prior weights, in possessions, for shrinking estimates toward the global mean. Teams differ by
# a few hundredths of a point, while individual possessions vary by more than one point.
TEAM_PRIOR = 1_500
START_PRIOR = 5

DEFAULT_EXPECTED_POINTS = 1.0


def possessions(play_by_play: DataFrame) -> DataFrame:
    """Return each possession with its ``season``, ``team_id``, ``start_type`` and ``points``."""
    return (
        get_possession_events(play_by_play, "season")
        .groupBy(*POSSESSION_KEY, "team_id")
        .agg(
            F.min_by("season", "eventnum").alias("season"),
            F.zeroifnull(F.max("after_type")).alias("start_type"),
            F.sum("points").alias("points"),
        )
    )


@dataclass(frozen=True)
class ExpectedPointsModel:
    """Additive model with a ``base`` per start type and an ``effect`` per team, held as DataFrames."""

    starts: DataFrame
    teams: DataFrame

    @classmethod
    def fit(cls, training_data: DataFrame) -> Self:
        """Estimate team effects, then fit each start type's baseline to the residuals."""
        group_totals = checkpoint(
            training_data.groupBy("start_type", "team_id").agg(
                F.count("*").alias("n"), F.sum("points").alias("points")
            )
        )
        (global_mean,) = group_totals.agg(
            F.coalesce(ratio_of_sums("points", "n"), F.lit(DEFAULT_EXPECTED_POINTS))
        ).first()
        centered_points = F.col("points") - global_mean * F.col("n")
        team_effects = group_totals.groupBy("team_id").agg(
            (F.sum(centered_points) / (F.sum("n") + TEAM_PRIOR)).alias("effect")
        )
        start_type_rows = [{"start_type": start_type} for start_type in START_TYPES]
        all_start_types = literal_dataframe(
            training_data.sparkSession, start_type_rows, "start_type int"
        )
        residual_sum = total(centered_points - F.col("effect") * F.col("n"))
        baselines = (
            union_by_name([group_totals.join(team_effects, "team_id"), all_start_types])
            .groupBy("start_type")
            .agg(
                (global_mean + residual_sum / (total("n") + START_PRIOR)).alias("base")
            )
        )
        return cls(baselines, team_effects)

    def save(self, path: str) -> None:
        """Publish the model as the tables ``starts`` and ``teams``."""
        spark = self.starts.sparkSession
        run_concurrently(
            spark,
            lambda: Table(spark, f"{path}/starts").overwrite(self.starts),
            lambda: Table(spark, f"{path}/teams").overwrite(self.teams),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the most recently saved model from ``path``."""
        return cls(
            Table(spark, f"{path}/starts").read(), Table(spark, f"{path}/teams").read()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``expected_points`` to the output of :func:`possessions`. Unseen teams get a zero effect."""
        expected_points = F.greatest(F.col("base") + F.zeroifnull("effect"), F.lit(0.0))
        return (
            df.join(self.starts, "start_type", "left")
            .join(self.teams, "team_id", "left")
            .select(*df.columns, expected_points.alias("expected_points"))
        )
