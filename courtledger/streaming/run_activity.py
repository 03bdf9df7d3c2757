"""Sessionize run logs so that stalls can be detected while a run is in progress."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtledger.functions.times import floor_time, seconds_between, utc_date
from courtledger.plans.logs.records import (
    LINE_KEY,
    LOG_ORDER,
    is_warning_or_above,
    parse_records,
)
from courtledger.plans.logs.runs import STALL_SECONDS
from courtledger.session import checkpoint
from courtledger.sources import schemas
from courtledger.sources.table import Table
from courtledger.streaming.job import StreamJob, collect_partition_values

_RUN_DAY_KEY = ["run_id", "day"]
_SESSION_SCHEMA = """
    run_id string, started_at timestamp, ended_at timestamp, n_records bigint, problems bigint,
    day date"""


def build_partial_sessions(records: DataFrame) -> DataFrame:
    """Aggregate each run's records into time buckets too short to contain a stall."""
    return (
        records.groupBy(
            "run_id", floor_time(F.col("logged_at"), STALL_SECONDS).alias("slice")
        )
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.count("*").alias("n_records"),
            F.count_if(is_warning_or_above()).alias("problems"),
        )
        .withColumn("day", utc_date(F.col("slice")))
        .drop("slice")
    )


def merge_sessions(sessions: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge sessions within each group that overlap or are at most ``STALL_SECONDS`` apart."""
    window = Window.partitionBy(*group_cols).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("silence", seconds_between(max_previous_end, "started_at"))
        .withColumn("stalls", F.count_if(F.col("silence") > STALL_SECONDS).over(window))
        .groupBy(*group_cols, "stalls")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_records").alias("n_records"),
            F.sum("problems").alias("problems"),
        )
        .drop("stalls")
    )


class RunActivity(StreamJob):
    """Maintains a table of activity sessions. A late log line can still merge two sessions.

    Spark's session windows either drop late data or emit all sessions in every batch. This job
    instead merges each micro-batch with the stored sessions of only the affected runs and days.
    """

    SCHEMA = schemas.RUN_LOGS

    @cached_property
    def table(self) -> Table:
        """The session table: one row per run and session, split at midnight UTC, partitioned by day."""
        return Table(
            self.spark, f"{self.path}/stretches", _SESSION_SCHEMA, _RUN_DAY_KEY, "day"
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        deduplicated_df = (
            parse_records(stream_df)
            .filter(F.col("run_id").isNotNull())
            .select("run_id", "level", *LOG_ORDER)
            .dropDuplicates(LINE_KEY)
        )
        return {"stretches": deduplicated_df.writeStream.foreachBatch(self.apply)}

    def result(self) -> DataFrame:
        return merge_sessions(self.table.read(), ["run_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of new records into the table, skipping already committed batches."""
        incoming_df = checkpoint(build_partial_sessions(batch_df))
        existing_df = self.table.read(collect_partition_values(incoming_df, "day"))
        matched_df = existing_df.join(
            incoming_df.select(*_RUN_DAY_KEY).distinct(), _RUN_DAY_KEY, "left_semi"
        )
        self.table.replace(
            merge_sessions(matched_df.unionByName(incoming_df), _RUN_DAY_KEY),
            batch_id=batch_id,
        )
