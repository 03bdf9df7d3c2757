"""Streaming ingestion of API responses into a box score table."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtledger.operators.cells import columns_from_schema, explode_primary_rows
from courtledger.operators.envelope import (
    is_http_ok,
    validate_responses,
    with_result_sets,
)
from courtledger.plans.ingest.artifacts import SEASON_PARTITION, season_partition_value
from courtledger.plans.payloads.pulls import (
    ARRIVAL_ORDER,
    BOX_SCORE,
    LEAGUE_SEASON_KEY,
    get_latest_responses,
)
from courtledger.session import checkpoint, run_concurrently
from courtledger.sources import schemas
from courtledger.sources.table import Table
from courtledger.streaming.job import StreamJob, collect_partition_values

GAME_KEY = [*LEAGUE_SEASON_KEY, "game_id"]

_CELL_SCHEMA = (
    "team_id bigint, player_id bigint, min_played string, pts int, reb int, ast int"
)
_TABLE_SCHEMA = f"""
    league_id bigint, season string, game_id string, row_pos int, received_at timestamp,
    payload_id bigint, {SEASON_PARTITION} string, {_CELL_SCHEMA}"""


class LiveBoxScores(StreamJob):
    """Maintains the rows of the latest valid box score for each game.

    Each row records its source response, and an empty box score is stored as a single row with a
    null ``row_pos``. The table is therefore the job's only state: it is enough to determine whether
    an incoming response is newer than the stored one.
    """

    SCHEMA = schemas.PAYLOADS

    @cached_property
    def table(self) -> Table:
        """The box score table, partitioned by season. A batch reads only the seasons it affects."""
        return Table(
            self.spark,
            f"{self.path}/box_scores",
            _TABLE_SCHEMA,
            [*GAME_KEY, SEASON_PARTITION],
            SEASON_PARTITION,
        )

    @cached_property
    def quarantine(self) -> Table:
        """The table of invalid responses, with the rejection reason in ``verdict``."""
        schema = f"{self.SCHEMA}, verdict string"
        return Table(self.spark, f"{self.path}/quarantine", schema, ["payload_id"])

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        responses = stream_df.filter(F.col("endpoint") == BOX_SCORE)
        return {"box_scores": responses.writeStream.foreachBatch(self.apply)}

    def result(self) -> DataFrame:
        df = self.table.read().filter(F.col("row_pos").isNotNull())
        cell_cols = (column.name for column in columns_from_schema(_CELL_SCHEMA))
        return df.select(*GAME_KEY, "row_pos", "payload_id", *cell_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of box scores and quarantine invalid responses. Idempotent."""
        verdict = (
            F.when(is_http_ok(), F.col("fault.verdict"))
            .otherwise("no_answer")
            .alias("verdict")
        )
        validated_df = validate_responses(batch_df.dropDuplicates(["payload_id"]))
        validated_df = checkpoint(validated_df.select(*batch_df.columns, verdict))
        is_valid = F.col("verdict").isNull()
        run_concurrently(
            self.spark,
            lambda: self.table.replace(self._newer_rows(validated_df.filter(is_valid))),
            lambda: self.quarantine.replace(
                validated_df.filter(~is_valid), batch_id=batch_id
            ),
        )

    def _newer_rows(self, valid_df: DataFrame) -> DataFrame:
        arrival_key = F.struct(*ARRIVAL_ORDER)
        with_partition_df = valid_df.withColumn(
            SEASON_PARTITION, season_partition_value(F.col("season"))
        )
        incoming_df = with_partition_df.withColumnRenamed("subject", "game_id")
        existing_df = self.table.read(
            collect_partition_values(incoming_df, SEASON_PARTITION)
        )
        first_rows_df = existing_df.filter(
            F.col("row_pos").isNull() | (F.col("row_pos") == 0)
        )
        matched_df = first_rows_df.join(
            incoming_df.select(*GAME_KEY).distinct(), GAME_KEY, "left_semi"
        )
        updates_df = (
            get_latest_responses(incoming_df, GAME_KEY)
            .join(
                matched_df.select(*GAME_KEY, arrival_key.alias("stored")),
                GAME_KEY,
                "left",
            )
            .filter(F.col("stored").isNull() | (arrival_key > F.col("stored")))
        )
        passthrough_cols = [*GAME_KEY, "row_pos", *ARRIVAL_ORDER, SEASON_PARTITION]
        return explode_primary_rows(
            with_result_sets(updates_df),
            passthrough_cols,
            columns_from_schema(_CELL_SCHEMA),
            keep_empty=True,
        )
