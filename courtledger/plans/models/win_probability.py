"""Home win probability model based on score margin and time remaining.

Following Stern (1994), the margin is modelled as a random walk: the effect of a lead scales with
the inverse square root of the time remaining, and home advantage scales with the square root.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import clamp
from courtledger.functions.basketball import location, is_loss, won
from courtledger.operators.linear_models import LinearModel, fit_logistic
from courtledger.operators.rows import join_summary, union_by_name
from courtledger.plans.games.events import EVENT_KEY, get_game_events, margin_before
from courtledger.plans.teams.games import team_lines
from courtledger.sources.literals import literal_dataframe

GAME_SECONDS = event.QUARTERS * event.QUARTER_SECONDS

# Even at 0:00 a last shot or free throws may follow.
LAST_PLAY_SECONDS = 10

# Cap on the time-scaled lead, in equivalent points at tip-off, so a score typo cannot skew the fit.
DECISIVE_LEAD = 60

# Prior: the log odds per point of lead with a full game remaining, weighted as PRIOR_EVENTS
# pseudo-observations (about twenty games).
PRIOR_LOG_ODDS_PER_POINT = 0.13
PRIOR_EVENTS = 10_000


def extract_game_states(play_by_play: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return the pre-event margin, time left and outcome for each timed event of decided games."""
    results = (
        team_lines(team_games.filter(location() == "Home"), "wl")
        .groupBy("game_id")
        .agg(F.when(F.count("*") == 1, F.max("wl")).alias("wl"))
        .filter(won() | is_loss())
    )
    period = F.col("period_no")
    quarters_left = event.QUARTERS - F.least(period, F.lit(event.QUARTERS))
    seconds_left = (F.col("clock") + quarters_left * event.QUARTER_SECONDS).alias(
        "seconds_left"
    )
    columns = ["season", period, event.clock(), event.margin()]
    return (
        get_game_events(play_by_play, columns, margin_before())
        .filter(F.col("clock").isNotNull() & (period >= 1))
        .transform(join_summary, results, ["game_id"])
        .select(
            *EVENT_KEY, "season", "margin_before", seconds_left, won().alias("home_won")
        )
    )


def _build_features() -> dict[str, Column]:
    sqrt_time = F.sqrt((F.col("seconds_left") + LAST_PLAY_SECONDS) / GAME_SECONDS)
    scaled_lead = clamp(
        F.col("margin_before") / sqrt_time, -DECISIVE_LEAD, DECISIVE_LEAD
    )
    return {"scaled_lead": scaled_lead, "root_of_time": sqrt_time}


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    leads = (-20, -10, -5, 5, 10, 20)
    rows = []
    for lead in leads:
        win_prob = 1 / (1 + math.exp(-PRIOR_LOG_ODDS_PER_POINT * lead))
        for label, label_prob in ((True, win_prob), (False, 1 - win_prob)):
            weight = label_prob * PRIOR_EVENTS / len(leads)
            rows.append({"margin_before": lead, "label": label, "weight": weight})
    examples = literal_dataframe(
        spark, rows, "margin_before int, label boolean, weight double"
    )
    return examples.withColumn("seconds_left", F.lit(GAME_SECONDS))


def fit(game_states: DataFrame) -> LinearModel:
    """Fit a logistic regression on the output of :func:`extract_game_states`.

    A prior keeps the model stable with little or no training data.
    """
    grouped = game_states.groupBy(
        "margin_before", "seconds_left", F.col("home_won").alias("label")
    )
    examples = union_by_name(
        [
            grouped.agg(F.count("*").alias("weight")),
            _build_prior_examples(game_states.sparkSession),
        ]
    )
    features = _build_features()
    return fit_logistic(examples.withColumns(features), list(features), constant=False)


def predict(game_states: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``home_win_probability`` to the output of :func:`extract_game_states`."""
    return game_states.withColumns(_build_features()).select(
        *game_states.columns, model.probability().alias("home_win_probability")
    )
