"""Aggregate increment and observation events into counters and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import is_finite, total, sum_if
from courtledger.functions.labels import METRIC_NAME, normalize_labels, label_text
from courtledger.functions.text import matches
from courtledger.functions.times import utc_date
from courtledger.plans.metrics.registry import BUCKET_BOUNDS, REQUEST_DURATION
from courtledger.sources.literals import literal_dataframe

INCREMENT, OBSERVATION = "inc", "observe"

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def rejection_reason() -> Column:
    """Return the reason an event fails validation, or null if it is valid."""
    return (
        F.when(~F.col("kind").isin(INCREMENT, OBSERVATION), "unknown_kind")
        .when(~matches(F.col("metric"), METRIC_NAME), "invalid_name")
        .when(F.col("amount").isNull(), "no_amount")
        .when(~is_finite("amount"), "not_finite")
        .when((F.col("kind") == INCREMENT) & (F.col("amount") < 0), "negative")
    )


def get_events_by_kind(
    events: DataFrame, kind: str, *columns: Column | str
) -> DataFrame:
    """Return deduplicated events of the given kind, with ``amount`` and normalized ``labels``."""
    return (
        events.filter(F.col("kind") == kind)
        .select(
            "event_id", "amount", normalize_labels("labels").alias("labels"), *columns
        )
        .distinct()
    )


def accepted(events: DataFrame) -> DataFrame:
    """Return the events that pass validation."""
    return events.filter(rejection_reason().isNull())


def rejected_increments(events: DataFrame) -> DataFrame:
    """Return distinct invalid increments with their original columns and a rejection ``reason``."""
    increments = events.filter(F.col("kind") == INCREMENT).withColumn(
        "reason", rejection_reason()
    )
    return increments.filter(F.col("reason").isNotNull()).distinct()


def aggregate_worker_counters(events: DataFrame) -> DataFrame:
    """Compute totals and accepted/rejected increment counts per worker, counter and label set."""
    is_accepted = F.col("reason").isNull()
    return (
        get_events_by_kind(
            events, INCREMENT, "worker", "metric", rejection_reason().alias("reason")
        )
        .groupBy("worker", "metric", "labels")
        .agg(
            label_text(F.col("labels")),
            sum_if(is_accepted, "amount").alias("total"),
            F.count_if(is_accepted).alias("increments"),
            F.count("reason").alias("rejected"),
        )
        .drop("labels")
    )


def lookup_totals(
    events: DataFrame,
    series: Sequence[tuple[str, Mapping[str, object]]],
    kind: str = INCREMENT,
) -> DataFrame:
    """Look up the ``total`` for each metric and exact label set, defaulting to 0 if unreported.

    When ``kind`` is ``observe``, the total is the histogram sum.
    """
    rows = [
        {
            "metric": metric,
            "labels": {name: str(value) for name, value in labels.items()},
        }
        for metric, labels in series
    ]
    label_entries = F.map_entries("labels").cast(events.schema["labels"].dataType)
    requested_series = literal_dataframe(
        events.sparkSession, rows, "metric string, labels map<string, string>"
    )
    valid_events = accepted(
        events.filter(F.col("metric").isin([row["metric"] for row in rows]))
    )
    totals = (
        get_events_by_kind(valid_events, kind, "metric")
        .groupBy("metric", "labels")
        .sum("amount")
    )
    return (
        requested_series.withColumn("labels", normalize_labels(label_entries))
        .join(totals.toDF("metric", "labels", "total"), ["metric", "labels"], "left")
        .select(
            "metric", label_text(F.col("labels")), F.zeroifnull("total").alias("total")
        )
    )


def histogram_aggregates() -> list[Column]:
    """Return aggregate expressions for ``cumulative`` bucket counts, ``total_count`` and ``total_sum``."""
    cumulative_counts = (
        F.count_if(F.col("amount") <= float(bound)) for bound in BUCKET_BOUNDS
    )
    return [
        F.array(*cumulative_counts).alias("cumulative"),
        F.count("amount").alias("total_count"),
        total("amount").alias("total_sum"),
    ]


def _get_observations(events: DataFrame, metric: str, *columns: Column) -> DataFrame:
    return get_events_by_kind(
        accepted(events.filter(F.col("metric") == metric)), OBSERVATION, *columns
    )


def histogram(events: DataFrame, metric: str = REQUEST_DURATION) -> DataFrame:
    """Return a metric's per-bucket and cumulative counts, one row per label set and bucket."""
    bucket = F.col("bucket")
    cumulative = F.get("cumulative", bucket)
    previous_cumulative = F.zeroifnull(F.get("cumulative", bucket - 1))
    return (
        _get_observations(events, metric)
        .groupBy("labels")
        .agg(*histogram_aggregates())
        .select("*", F.posexplode(F.lit(list(BUCKET_BOUNDS))).alias("bucket", "le"))
        .select(
            label_text(F.col("labels")),
            (bucket + 1).alias("bucket_no"),
            "le",
            (cumulative - previous_cumulative).alias("in_bucket"),
            cumulative.alias("cumulative"),
            "total_count",
            "total_sum",
        )
    )


def estimate_daily_quantiles(
    events: DataFrame,
    metric: str = REQUEST_DURATION,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Estimate a metric's percentiles per UTC day and label set using a mergeable sketch."""
    event_date = utc_date(F.col("emitted_at")).alias("event_date")
    estimates = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        _get_observations(events, metric, event_date)
        .groupBy("event_date", "labels")
        .agg(
            label_text(F.col("labels")),
            F.count("*").alias("observations"),
            F.max("amount").alias("max_seconds"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
        .drop("labels")
    )
