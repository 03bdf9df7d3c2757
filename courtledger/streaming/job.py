"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtledger.session import SHUFFLE_PARTITIONS
from courtledger.sources.landing import LandingZone

_POLL_SECONDS = 5

# The jobs accept arbitrarily late data, so their state is unbounded. RocksDB keeps it off-heap,
# and changelog checkpointing persists only the changes made by each micro-batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings and one shuffle partition per core, where unset.

    Each partition has a state store that every batch must commit, and Spark never coalesces them.
    """
    defaults = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism,
    }
    with _START_LOCK:
        unset_keys = [key for key in defaults if not spark.conf.get(key, None)]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def collect_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect a batch's distinct partition values, bounded by the table's partition count."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


class StreamJob(ABC):
    """A streaming job that reads ``SCHEMA`` records and keeps tables and checkpoints in ``path``.

    The result is independent of arrival order, micro-batch boundaries, duplicate deliveries and
    restarts.
    """

    SCHEMA: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the queries from their checkpoints with a trigger, e.g. ``processingTime="1 minute"``."""
        sinks = self.sinks(stream_df)
        with _use_state_store_defaults(stream_df.sparkSession):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{self.path}/progress/{name}"
                )
                for name, sink in sinks.items()
            ]

    def follow(self, landing: LandingZone, every: str | None = None) -> None:
        """Process all new files and stop, or keep running if ``every`` sets a trigger interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries = self.start(landing.stream(), **trigger)
        try:
            # Poll each query in turn so that a failure in any of them is raised promptly.
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def replay(self, source_df: DataFrame, num_deliveries: int = 3) -> DataFrame:
        """Backfill from ``source_df``, restarting between deliveries, and return the result."""
        landing = LandingZone(
            self.spark, f"{self.path}/landing", self.SCHEMA, "parquet"
        )
        for _ in landing.deliver_in_parts(source_df, num_deliveries):
            self.follow(landing)
        return self.result()
