"""Column expressions for play-by-play data. Each operates on a single event row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtledger.functions.basketball import clock_seconds
from courtledger.functions.text import matches

# Values of eventmsgtype.
MADE_SHOT = 1
MISSED_SHOT = 2
FREE_THROW = 3
REBOUND = 4
TURNOVER = 5
FOUL = 6
SUBSTITUTION = 8
SHOTS = (MADE_SHOT, MISSED_SHOT)

QUARTERS = 4
QUARTER_SECONDS = 720
OVERTIME_SECONDS = 300


def is_event_type(*types: int) -> Column:
    """Return whether the event has one of the given types."""
    return F.col("eventmsgtype").isin(*types)


def _description_contains(word: str) -> Column:
    found = F.col("homedescription").contains(word) | F.col(
        "visitordescription"
    ).contains(word)
    return F.coalesce(found, F.lit(False))


def team() -> Column:
    """Return ``team_id``, the team credited with the event."""
    return F.col("player1_team_id").alias("team_id")


def shot_value() -> Column:
    """Return ``shot_value``, the point value of a field goal attempt if made."""
    return F.when(_description_contains("3PT"), 3).otherwise(2).alias("shot_value")


def shot_distance() -> Column:
    """Extract ``distance`` in feet from the shot description, such as ``16'``."""
    description = F.concat_ws(" ", "homedescription", "visitordescription")
    feet = F.regexp_extract(description, r"(?<!\d)(\d{1,2})'", 1)
    return F.nullif(feet, F.lit("")).try_cast("int").alias("distance")


def points() -> Column:
    """Return ``points``, the points the team scored on the event."""
    return (
        F.when(is_event_type(MADE_SHOT), shot_value())
        .when(is_event_type(FREE_THROW) & ~_description_contains("MISS"), 1)
        .otherwise(0)
        .alias("points")
    )


def clock() -> Column:
    """Parse ``clock``, the seconds left in the period; null if malformed."""
    return clock_seconds("pctimestring").alias("clock")


def elapsed(seconds_left: Column) -> Column:
    """Convert a :func:`clock` to ``elapsed`` seconds since tip-off; null without a valid period."""
    period = F.col("period_no").cast("bigint")
    quarters = F.least(period, F.lit(QUARTERS))
    period_end = quarters * QUARTER_SECONDS + (period - quarters) * OVERTIME_SECONDS
    return F.when(period >= 1, period_end - seconds_left).alias("elapsed")


def margin() -> Column:
    """Parse ``margin``, home minus away points after the event; null if missing or malformed."""
    raw_margin = F.col("scoremargin")
    return (
        F.when(raw_margin == "TIE", 0)
        .when(matches(raw_margin, r"-?\d{1,4}"), raw_margin.try_cast("int"))
        .alias("margin")
    )


def score() -> Column:
    """Parse ``score`` into ``[away, home]`` after the event; null if missing or malformed."""
    raw_score = F.col("score")
    team_scores = F.split(raw_score, " - ").try_cast("array<int>")
    return F.when(matches(raw_score, r"\d{1,4} - \d{1,4}"), team_scores).alias("score")


def box_score_counts() -> dict[str, Column]:
    """Map each box score stat to the condition that credits it to the event's first player.

    Requires the ``points`` column.
    """
    return {
        "fgm": is_event_type(MADE_SHOT),
        "fga": is_event_type(*SHOTS),
        "fg3m": F.col("points") == 3,
        "ftm": F.col("points") == 1,
        "fta": is_event_type(FREE_THROW),
        "reb": is_event_type(REBOUND),
        "tov": is_event_type(TURNOVER),
        "pf": is_event_type(FOUL),
    }
