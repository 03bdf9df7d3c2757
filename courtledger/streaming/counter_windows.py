"""Streaming counter totals over five-minute sliding windows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtledger.functions.times import MICROS, MINUTE
from courtledger.plans.metrics.events import INCREMENT, accepted
from courtledger.sources import schemas
from courtledger.sources.table import Table
from courtledger.streaming.job import StreamJob

WINDOW_SECONDS = 5 * MINUTE
SLIDE_SECONDS = MINUTE
MAX_DELAY_SECONDS = 10 * MINUTE

_TOTALS_SCHEMA = """
    window_start timestamp, metric string, total double, increments bigint, per_second double"""


def _filter_valid_increments(events: DataFrame) -> DataFrame:
    return accepted(events.filter(F.col("kind") == INCREMENT))


def _is_late() -> Column:
    return (
        F.unix_micros("received_at") - F.unix_micros("emitted_at")
        > MAX_DELAY_SECONDS * MICROS
    )


def compute_window_totals(events: DataFrame) -> DataFrame:
    """Sum on-time increments per window and metric. Accepts batch or streaming input."""
    window = F.window(
        "emitted_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    return (
        _filter_valid_increments(events)
        .filter(~_is_late())
        .select("event_id", "emitted_at", "metric", "amount")
        .dropDuplicates(["event_id", "emitted_at"])
        .groupBy(window, "metric")
        .agg(F.sum("amount").alias("total"), F.count("*").alias("increments"))
        .select(
            F.col("window.start").alias("window_start"), "metric", "total", "increments"
        )
        .withColumn("per_second", F.col("total") / WINDOW_SECONDS)
    )


class CounterWindows(StreamJob):
    """Maintains a table of :func:`compute_window_totals` and stores late increments separately.

    Lateness depends on ``emitted_at`` and ``received_at``, not on processing time, so files can be
    read in any order and every valid increment is either counted or recorded as late.
    """

    SCHEMA = schemas.METRIC_EVENTS

    @cached_property
    def table(self) -> Table:
        """The totals table, with one row per window and metric."""
        return Table(
            self.spark,
            f"{self.path}/totals",
            _TOTALS_SCHEMA,
            ["window_start", "metric"],
        )

    @cached_property
    def late_events(self) -> Table:
        """The table of late-arriving increments excluded from the totals."""
        return Table(self.spark, f"{self.path}/late_events", self.SCHEMA, ["event_id"])

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        late_writer = _filter_valid_increments(stream_df).filter(_is_late()).writeStream
        totals_writer = compute_window_totals(stream_df).writeStream.outputMode(
            "update"
        )
        return {
            "totals": totals_writer.foreachBatch(
                lambda batch_df, _: self.table.replace(batch_df)
            ),
            "late_events": late_writer.foreachBatch(
                lambda batch_df, _: self.late_events.replace(batch_df.distinct())
            ),
        }

    def result(self) -> DataFrame:
        return self.table.read()
