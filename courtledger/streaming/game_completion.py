"""Track which games have received both a box score and a play-by-play response."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtledger.operators.envelope import validate_responses
from courtledger.plans.payloads.pulls import (
    ARRIVAL_ORDER,
    BOX_SCORE,
    LEAGUE_SEASON_KEY,
    PLAY_BY_PLAY,
    PULL_KEY,
)
from courtledger.sources import schemas
from courtledger.sources.table import Table
from courtledger.streaming.job import StreamJob

_GAME_STATE_SCHEMA = """
    league_id bigint, season string, game_id string, box_at timestamp, events_at timestamp,
    completed_at timestamp, state string, unusable_responses bigint"""


def game_states(payloads: DataFrame) -> DataFrame:
    """Compute each game's first valid response times and completion state (batch or streaming)."""

    def first_valid_received_at(endpoint: str) -> Column:
        is_valid_for_endpoint = F.col("usable") & (F.col("endpoint") == endpoint)
        return F.min(F.when(is_valid_for_endpoint, F.col("received_at")))

    box_at = first_valid_received_at(BOX_SCORE)
    events_at = first_valid_received_at(PLAY_BY_PLAY)
    is_complete = box_at.isNotNull() & events_at.isNotNull()
    state = (
        F.when(is_complete, "complete")
        .when(events_at.isNotNull(), "waiting_for_box")
        .when(box_at.isNotNull(), "waiting_for_events")
        .otherwise("waiting_for_both")
    )
    return (
        validate_responses(
            payloads.filter(F.col("endpoint").isin(BOX_SCORE, PLAY_BY_PLAY))
        )
        .select(*PULL_KEY, *ARRIVAL_ORDER, "usable")
        .dropDuplicates(["payload_id"])
        .groupBy(*LEAGUE_SEASON_KEY, F.col("subject").alias("game_id"))
        .agg(
            box_at.alias("box_at"),
            events_at.alias("events_at"),
            F.when(is_complete, F.greatest(box_at, events_at)).alias("completed_at"),
            state.alias("state"),
            F.count_if(~F.col("usable")).alias("unusable_responses"),
        )
    )


class GameCompletion(StreamJob):
    """Maintains a table of :func:`game_states`. Each micro-batch upserts only the affected games.

    Responses may arrive arbitrarily late, so there is no watermark. The state store holds one ID
    per response and three values per game, but no response bodies.
    """

    SCHEMA = schemas.PAYLOADS

    @cached_property
    def table(self) -> Table:
        """The completion state table, with one row per game."""
        return Table(
            self.spark,
            f"{self.path}/game_states",
            _GAME_STATE_SCHEMA,
            [*LEAGUE_SEASON_KEY, "game_id"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = game_states(stream_df).writeStream.outputMode("update")
        return {
            "game_states": writer.foreachBatch(
                lambda batch_df, _: self.table.replace(batch_df)
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()
