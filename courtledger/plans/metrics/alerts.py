"""Evaluate the six operational alerts per worker and scrape."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import sum_if
from courtledger.functions.times import DAY, HOUR, MICROS, MINUTE
from courtledger.plans.metrics import registry
from courtledger.plans.metrics.dashboard import RATE_WINDOW_SECONDS, rises

MAX_FAILED_GAMES_PER_HOUR = 10
MIN_REQUESTS_PER_RETRY = 5


class _IncreaseSpec(NamedTuple):
    """Metric, lookback window and optional outcome filter for a rolling counter increase."""

    metric: str
    seconds: int
    outcome: str | None = None

    def counts_sample(self) -> Column:
        matches_metric = F.col("metric") == self.metric
        return (
            matches_metric & (F.col("outcome") == self.outcome)
            if self.outcome
            else matches_metric
        )


_INCREASE_SPECS = {
    "failures": _IncreaseSpec(registry.REQUEST_FAILURES, DAY),
    "retries": _IncreaseSpec(registry.RETRIES, RATE_WINDOW_SECONDS),
    "requests": _IncreaseSpec(registry.REQUESTS, RATE_WINDOW_SECONDS),
    "any_requests": _IncreaseSpec(registry.REQUESTS, 10 * MINUTE),
    "failed_games": _IncreaseSpec(registry.GAMES_FAILED, HOUR),
    "run_errors": _IncreaseSpec(registry.RUNS, DAY, outcome="error"),
    "rows_written": _IncreaseSpec(registry.ROWS_WRITTEN, HOUR),
}


def _compute_rolling_increases(samples: DataFrame) -> DataFrame:
    """Compute each rolling increase in ``_INCREASE_SPECS`` per worker and scrape.

    Rows are partitioned by worker and day, and each partition also includes the previous day.
    The 24-hour increase adds two running totals: the current day so far and the remainder of the
    previous day. Totals never use subtraction, so a delta of any magnitude counts in full and
    leaves no floating-point error behind once it falls out of the window.
    """
    delta_sums = (
        sum_if(spec.counts_sample(), "rise").alias(name)
        for name, spec in _INCREASE_SPECS.items()
    )
    micros = F.unix_micros("scraped_at")
    day_offset = F.col("age")
    time_of_day = F.pmod(micros, F.lit(DAY * MICROS))
    day_window = Window.partitionBy("worker", "day")
    time_window = day_window.orderBy("micros")
    reverse_time_of_day_window = day_window.orderBy(F.desc("time_of_day"))

    def rolling_increase(delta: Column, window_seconds: int) -> Column:
        if window_seconds < DAY:
            return F.sum(delta).over(
                time_window.rangeBetween(1 - window_seconds * MICROS, 0)
            )
        current_day_sum, previous_day_sum = (
            F.sum(F.when(day_offset == days, delta).otherwise(0)) for days in (0, 1)
        )
        remainder = previous_day_sum.over(
            reverse_time_of_day_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        return current_day_sum.over(time_window) + F.zeroifnull(remainder)

    return (
        rises(samples)
        .groupBy("worker", "scraped_at")
        .agg(*delta_sums)
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumns({"micros": micros, "time_of_day": time_of_day})
        .withColumn("day", micros - time_of_day + day_offset * (DAY * MICROS))
        .withColumns(
            {
                name: rolling_increase(F.col(name), _INCREASE_SPECS[name].seconds)
                for name in _INCREASE_SPECS
            }
        )
        .filter(day_offset == 0)
    )


def evaluate_alerts(samples: DataFrame) -> DataFrame:
    """Return one row per worker and scrape, with a boolean column for each alert."""
    requests = F.greatest("requests", F.lit(RATE_WINDOW_SECONDS))
    return _compute_rolling_increases(samples).select(
        "worker",
        "scraped_at",
        (F.col("failures") > 0).alias("permanent_failure"),
        (F.col("retries") * MIN_REQUESTS_PER_RETRY > requests).alias("retry_pressure"),
        (F.col("any_requests") == 0).alias("zero_requests"),
        (F.col("failed_games") > MAX_FAILED_GAMES_PER_HOUR).alias("games_failing"),
        (F.col("run_errors") > 0).alias("run_error"),
        (F.col("rows_written") == 0).alias("zero_rows"),
    )
