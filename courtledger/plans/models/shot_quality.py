"""Model the probability that a shot is made.

Features describe where and how a shot was taken but exclude the shooter. Expected points therefore
measure shot selection, and points above expectation measure shot making.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import clamp
from courtledger.operators.linear_models import LinearModel, fit_logistic
from courtledger.operators.rows import union_by_name
from courtledger.plans.games.events import EVENT_KEY, get_game_events
from courtledger.sources.literals import literal_dataframe

# Values of eventmsgactiontype; all other values are treated as jump shots.
ACTIONS = {"hook": 3, "layup": 5, "dunk": 7}

# Linear spline knots, in feet, at which the slope of the log odds can change.
DISTANCE_KNOTS = (0, 4, 10, 22)

BUZZER_SECONDS = 2
PENALTY = 1e-4
MIN_PROBABILITY = 0.01

_SITUATION_COLUMNS = ["shot_value", "distance", "eventmsgactiontype", "at_buzzer"]


def extract_shots(play_by_play: DataFrame) -> DataFrame:
    """Extract field goal attempts with their shot context and ``made`` flag."""
    columns = [
        "season",
        F.col("player1_id").alias("player_id"),
        event.shot_value(),
        event.shot_distance(),
        "eventmsgactiontype",
        (event.clock() <= BUZZER_SECONDS).alias("at_buzzer"),
        event.is_event_type(event.MADE_SHOT).alias("made"),
    ]
    return get_game_events(
        play_by_play, columns, where=event.is_event_type(*event.SHOTS)
    )


def _build_features() -> dict[str, Column]:
    distance = F.col("distance")
    return {
        "is_three": F.col("shot_value").eqNullSafe(3),
        "is_at_buzzer": F.col("at_buzzer").eqNullSafe(True),
        "has_no_distance": distance.isNull(),
        **{
            f"feet_beyond_{knot}": F.greatest(distance - knot, F.lit(0))
            for knot in DISTANCE_KNOTS
        },
        **{
            f"is_{name}": F.col("eventmsgactiontype").eqNullSafe(code)
            for name, code in ACTIONS.items()
        },
    }


def fit(training_data: DataFrame) -> LinearModel:
    """Fit a logistic regression on the output of :func:`extract_shots`.

    Two pseudo-observations, one make and one miss, are added for smoothing.
    """
    weighted_shots = training_data.groupBy(
        *_SITUATION_COLUMNS, F.col("made").alias("label")
    ).agg(F.count("*").alias("weight"))
    pseudo_rows = [{"label": made, "weight": 1} for made in (True, False)]
    pseudo_observations = literal_dataframe(
        training_data.sparkSession, pseudo_rows, "label boolean, weight bigint"
    )
    features = _build_features()
    return fit_logistic(
        union_by_name([weighted_shots, pseudo_observations]).withColumns(features),
        list(features),
        PENALTY,
    )


def predict(shots: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``make_probability`` for the output of :func:`extract_shots`, clamped away from 0 and 1."""
    probability = clamp(model.probability(), MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return shots.withColumns(_build_features()).select(
        *EVENT_KEY,
        "season",
        "player_id",
        "shot_value",
        "made",
        probability.alias("make_probability"),
    )


def compute_shot_making(predictions: DataFrame) -> DataFrame:
    """Split each shooter's points per shot into shot selection (expected) and shot making (residual)."""
    shot_value = F.col("shot_value")
    expected = F.avg(shot_value * F.col("make_probability"))
    actual = F.avg(shot_value * F.col("made").cast("int"))
    return (
        predictions.dropna(subset="player_id")
        .groupBy("season", "player_id")
        .agg(
            F.count("*").alias("fga"),
            actual.alias("pts_per_shot"),
            expected.alias("shot_selection"),
            (actual - expected).alias("shot_making"),
        )
    )
