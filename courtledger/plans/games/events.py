"""Ordered play-by-play events, event timelines and line scores."""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import total, sum_if
from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.rows import join_summary
from courtledger.operators.running import (
    RunningAggregate,
    previous_non_null,
    running_count,
    with_running_aggregates,
)

EVENT_KEY = ["game_id", "eventnum"]


@lru_cache(maxsize=1)
def hot_games(play_by_play: DataFrame) -> HotGroups:
    """Find skewed games with too many rows for one task. Cached so this runs once per report."""
    return HotGroups.among(play_by_play, ["game_id"])


def get_game_events(
    play_by_play: DataFrame,
    columns: Sequence[Column | str],
    *steps: Mapping[str, RunningAggregate],
    where: Column | None = None,
) -> DataFrame:
    """Return deduplicated events matching ``where``, with ``columns`` and per-game running aggregates."""
    filtered = play_by_play if where is None else play_by_play.filter(where)
    events = filtered.select(*EVENT_KEY, *columns)
    return with_running_aggregates(
        events, ["game_id"], ["eventnum"], *steps, hot=hot_games(play_by_play)
    )


def margin_before() -> dict[str, RunningAggregate]:
    """Return a step that adds ``margin_before``: the previous non-null ``margin``, or 0 if none."""
    return {"margin_before": previous_non_null(F.col("margin"), default=0)}


def build_event_timeline(
    play_by_play: DataFrame,
    team_games: DataFrame,
    start_period: int = 0,
    end_period: int = 10,
) -> DataFrame:
    """Return events in a period range with sequence number, elapsed time, running score and date."""
    in_range = F.col("period_no").between(start_period, end_period)
    text = F.concat_ws(
        " | ", "homedescription", "neutraldescription", "visitordescription"
    )
    description = F.when(in_range, text).alias("description")
    events = get_game_events(
        play_by_play,
        ["period_no", "eventmsgtype", event.clock(), description, event.score()],
        {
            "seq": running_count(in_range),
            "score_before": previous_non_null(F.col("score")),
        },
        where=in_range | F.col("score").isNotNull(),
    )
    score = F.coalesce("score", "score_before")
    game_dates = team_games.groupBy("game_id").agg(
        F.min("game_date").alias("game_date")
    )
    return (
        events.filter(in_range)
        .select(
            *EVENT_KEY,
            F.col("seq").cast("int"),
            "period_no",
            "eventmsgtype",
            event.elapsed(F.col("clock")).alias("elapsed_seconds"),
            "description",
            F.zeroifnull(F.get(score, 0)).alias("away_score"),
            F.zeroifnull(F.get(score, 1)).alias("home_score"),
        )
        .transform(join_summary, game_dates, ["game_id"], "left")
    )


def compute_line_scores(play_by_play: DataFrame) -> DataFrame:
    """The line score: each club's points by quarter and in overtime, added up from the events."""
    period = F.col("period_no")
    quarters = range(1, event.QUARTERS + 1)
    last_period = F.max("last_period").over(Window.partitionBy("game_id"))
    return (
        get_game_events(
            play_by_play, [period, event.team(), event.points()], where=period >= 1
        )
        .groupBy("game_id", "team_id")
        .agg(
            *(
                sum_if(period == quarter, "points").alias(f"pts_q{quarter}")
                for quarter in quarters
            ),
            sum_if(period > event.QUARTERS, "points").alias("pts_overtime"),
            total("points").alias("pts"),
            F.max(period).alias("last_period"),
        )
        .withColumn("overtimes", F.greatest(last_period - event.QUARTERS, F.lit(0)))
        .filter(F.col("team_id").isNotNull())
        .drop("last_period")
    )
