"""Increases and rates from scraped counter values, without extrapolation to window boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import is_finite, sum_if
from courtledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    ceil_time,
    seconds_between,
)
from courtledger.operators.running import previous_non_null, with_running_aggregates
from courtledger.plans.metrics import registry

SERIES_KEY = ["worker", "metric", "endpoint", "reason", "job", "artifact", "outcome"]
RATE_WINDOW_SECONDS = 5 * MINUTE

_TILE_METRICS = (
    registry.REQUESTS,
    registry.REQUEST_FAILURES,
    registry.GAMES_FAILED,
    registry.RUNS,
)
_TRAFFIC_METRICS = (registry.REQUESTS, registry.RETRIES)


def rises(samples: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Return each finite sample once, with its delta (``rise``) from the previous one in its series.

    The first sample in a series has a delta of 0. A decrease is treated as a counter reset: the
    worker restarted and counted up from 0.
    """
    if metrics is not None:
        samples = samples.filter(F.col("metric").isin(*metrics))
    reading = F.col("reading")
    previous = F.col("reading_before")
    valid_samples = samples.filter(is_finite("reading"))
    lagged = with_running_aggregates(
        valid_samples,
        SERIES_KEY,
        ["scraped_at"],
        {"reading_before": previous_non_null(reading)},
    )
    delta = F.when(reading < previous, reading).otherwise(
        F.zeroifnull(reading - previous)
    )
    return lagged.withColumn("rise", delta).drop("reading_before")


def _aggregate_by_step(
    deltas: DataFrame, step_seconds: int, group_cols: Sequence[str]
) -> DataFrame:
    step_end = ceil_time(F.col("scraped_at"), step_seconds).alias("step_end")
    return deltas.groupBy(step_end, *group_cols).agg(
        F.sum("rise").alias("rise"), F.count("*").alias("n_samples")
    )


def _expand_to_windows(
    deltas: DataFrame, window_seconds: int, step_seconds: int, group_cols: Sequence[str]
) -> DataFrame:
    """Explode each step's summed deltas into one row per sliding window that contains the step.

    Windows exclude their start and include their ``window_end``. Samples are pre-aggregated per
    step so that only the sums are replicated.
    """
    offsets = F.explode(F.lit(list(range(0, window_seconds, step_seconds))))
    exploded = _aggregate_by_step(deltas, step_seconds, group_cols).withColumn(
        "offset", offsets
    )
    return exploded.withColumn(
        "window_end", add_seconds(F.col("step_end"), F.col("offset"))
    )


def compute_increases(
    samples: DataFrame,
    metrics: Sequence[str] = _TILE_METRICS,
    window_seconds: int = DAY,
    step_seconds: int = HOUR,
) -> DataFrame:
    """Compute the increase per metric and outcome over sliding windows ending at each step boundary."""
    return (
        _expand_to_windows(
            rises(samples, metrics), window_seconds, step_seconds, ["metric", "outcome"]
        )
        .groupBy("window_end", "metric", "outcome")
        .agg(F.sum("rise").alias("increase"), F.sum("n_samples").alias("n_samples"))
    )


def compute_endpoint_rates(
    samples: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS
) -> DataFrame:
    """Compute requests and retries per second by endpoint, over a window that slides every minute."""
    return (
        _expand_to_windows(
            rises(samples, _TRAFFIC_METRICS),
            window_seconds,
            MINUTE,
            ["metric", "endpoint", "worker"],
        )
        .groupBy("window_end", "metric", "endpoint")
        .agg(
            (F.sum("rise") / window_seconds).alias("per_second"),
            F.count_distinct("worker").alias("workers"),
        )
    )


def retry_pressure(
    samples: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS
) -> DataFrame:
    """Compute the ratio of retry rate to request rate, clamping the latter to at least one per second."""

    def metric_rate(metric: str) -> Column:
        return sum_if(F.col("metric") == metric, "rise") / window_seconds

    return (
        _expand_to_windows(
            rises(samples, _TRAFFIC_METRICS), window_seconds, MINUTE, ["metric"]
        )
        .groupBy("window_end")
        .agg(
            metric_rate(registry.REQUESTS).alias("request_rate"),
            metric_rate(registry.RETRIES).alias("retry_rate"),
        )
        .withColumn(
            "retry_ratio", F.col("retry_rate") / F.greatest("request_rate", F.lit(1.0))
        )
    )


def compute_hourly_rows_written(samples: DataFrame) -> DataFrame:
    """Compute rows written per job and hour, zero-filling gaps between active hours."""
    active_hours = (
        _aggregate_by_step(
            rises(samples, [registry.ROWS_WRITTEN]), HOUR, ["job", "worker"]
        )
        .groupBy("job", "step_end")
        .agg(F.sum("rise").alias("rows_written"), F.count("*").alias("workers"))
    )
    next_active_hour = F.lead("step_end").over(
        Window.partitionBy("job").orderBy("step_end")
    )
    idle_seconds = F.zeroifnull(seconds_between("step_end", next_active_hour) - HOUR)
    return (
        active_hours.withColumn("idle_seconds", idle_seconds)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), "idle_seconds", F.lit(HOUR)))
        )
        .select(
            "job",
            add_seconds(F.col("step_end"), F.col("offset")).alias("hour_end"),
            *(
                F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
                for name in ("rows_written", "workers")
            ),
        )
    )
