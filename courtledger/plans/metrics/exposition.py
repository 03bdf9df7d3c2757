"""Export a snapshot of all counters and histograms in the Prometheus text exposition format."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import total
from courtledger.functions.labels import label_text, format_sample_value, with_label
from courtledger.plans.metrics.events import (
    INCREMENT,
    OBSERVATION,
    accepted,
    get_events_by_kind,
    histogram_aggregates,
)
from courtledger.plans.metrics.registry import BUCKET_BOUNDS, COUNTERS, HISTOGRAMS
from courtledger.session import checkpoint
from courtledger.sources.literals import literal_dataframe
from courtledger.sources.versions import VersionedFolder

SAMPLE_COLUMNS = ["metric_type", "metric", "sample_name", "label_text", "sample_value"]

# Counters sort before histograms. HELP and TYPE lines have null labels, so they precede the samples.
_LINE_ORDER = ["metric_type", "metric", "labels", "position"]


def _aggregate_series(
    events: DataFrame, kind: str, metric_names: Iterable[str], *aggregates: Column
) -> DataFrame:
    """Aggregate per metric and label set, adding an empty series for registered metrics with no events."""
    valid_events = accepted(events).filter(F.col("kind") == kind)
    registered_metrics = literal_dataframe(
        events.sparkSession, [{"metric": n} for n in metric_names], "metric string"
    )
    unreported_metrics = registered_metrics.join(
        valid_events.select("metric").distinct(), "metric", "left_anti"
    )
    return (
        get_events_by_kind(valid_events, kind, "metric")
        .unionByName(
            unreported_metrics.withColumn("labels", F.array()), allowMissingColumns=True
        )
        .groupBy("metric", "labels")
        .agg(*aggregates)
    )


def _sample_struct(suffix: str, labels: Column, value: Column) -> Column:
    return F.struct(
        F.concat("metric", F.lit(suffix)).alias("sample_name"),
        label_text(labels),
        value.cast("double").alias("sample_value"),
    )


def _explode_samples(
    series: DataFrame, metric_type: str, ordered_samples: Column
) -> DataFrame:
    exploded = series.select(
        "*", F.posexplode(ordered_samples).alias("position", "sample")
    )
    return exploded.withColumn("metric_type", F.lit(metric_type)).select(
        *_LINE_ORDER, "sample.*"
    )


def build_samples(events: DataFrame) -> DataFrame:
    """Build one row per exposed sample: a counter total, or a histogram bucket, sum or count."""
    labels = F.col("labels")
    counters = _aggregate_series(
        events, INCREMENT, COUNTERS, total("amount").alias("total")
    )
    histograms = _aggregate_series(
        events, OBSERVATION, HISTOGRAMS, *histogram_aggregates()
    )
    buckets = F.zip_with(
        F.lit(list(BUCKET_BOUNDS)),
        "cumulative",
        lambda bound, count: _sample_struct(
            "_bucket", with_label(labels, "le", bound), count
        ),
    )
    sum_and_count = F.array(
        _sample_struct("_sum", labels, F.col("total_sum")),
        _sample_struct("_count", labels, F.col("total_count")),
    )
    return _explode_samples(
        counters, "counter", F.array(_sample_struct("", labels, F.col("total")))
    ).unionByName(
        _explode_samples(histograms, "histogram", F.concat(buckets, sum_and_count))
    )


def format_text_lines(samples: DataFrame) -> DataFrame:
    """Format the output of :func:`build_samples` as ordered exposition text, one ``line`` per row."""
    descriptions = {**COUNTERS, **HISTOGRAMS}
    help_texts = F.map_from_arrays(
        F.lit(list(descriptions)), F.lit(list(descriptions.values()))
    )
    help_text = F.coalesce(
        F.try_element_at(help_texts, "metric"), F.lit("Not registered.")
    )
    comments = F.array(
        F.concat_ws(" ", F.lit("# HELP"), "metric", help_text),
        F.concat_ws(" ", F.lit("# TYPE"), "metric", "metric_type"),
    )
    metric_families = samples.select("metric_type", "metric").distinct()
    line = F.concat(
        "sample_name",
        "label_text",
        F.lit(" "),
        format_sample_value(F.col("sample_value")),
    )
    return (
        metric_families.select("*", F.posexplode(comments).alias("position", "line"))
        .unionByName(
            samples.select(*_LINE_ORDER, line.alias("line")), allowMissingColumns=True
        )
        .orderBy(*_LINE_ORDER)
        .select("line")
    )


def write_snapshot(events: DataFrame, path: str) -> DataFrame:
    """Publish the snapshot as text part files, to be read in filename order, and return its samples."""
    samples = checkpoint(build_samples(events))
    VersionedFolder(events.sparkSession, path).commit(
        format_text_lines(samples).write.text
    )
    return samples.select(*SAMPLE_COLUMNS)
