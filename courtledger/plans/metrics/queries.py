"""Monitoring reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.metrics import alerts, dashboard, events, exposition, registry
from courtledger.plans.payloads import pulls
from courtledger.session import new_scratch_path
from courtledger.sources.dataset import Dataset
from courtledger.sources.table import Table


def metrics_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitoring snapshot as text and return its samples."""
    metric_events = Dataset(spark, data_dir).metric_events
    return exposition.write_snapshot(metric_events, new_scratch_path(spark, "metrics"))


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counter totals per worker and label set, quarantining rejected increments."""
    metric_events = Dataset(spark, data_dir).metric_events
    quarantine = Table(spark, new_scratch_path(spark, "rejected-increments"))
    quarantine.overwrite(events.rejected_increments(metric_events))
    return events.aggregate_worker_counters(metric_events)


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up request, retry and run outcome totals for game ingestion, defaulting to 0 if unreported."""
    traffic_series = [
        (metric, {"endpoint": endpoint})
        for metric in (registry.REQUESTS, registry.RETRIES)
        for endpoint in (pulls.GAME_FINDER, pulls.BOX_SCORE, pulls.PLAY_BY_PLAY)
    ]
    outcomes = ("success", "error")
    run_series = [
        (registry.RUNS, {"job": "ingest_games", "outcome": outcome})
        for outcome in outcomes
    ]
    return events.lookup_totals(
        Dataset(spark, data_dir).metric_events, traffic_series + run_series
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request latency histogram for each endpoint."""
    return events.histogram(Dataset(spark, data_dir).metric_events)


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail request latency per day and endpoint."""
    return events.estimate_daily_quantiles(Dataset(spark, data_dir).metric_events)


def counter_increase_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24-hour counter increases for the dashboard tiles at each hour boundary."""
    return dashboard.compute_increases(Dataset(spark, data_dir).metric_samples)


def endpoint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests and retries per second by endpoint over a five-minute sliding window."""
    return dashboard.compute_endpoint_rates(Dataset(spark, data_dir).metric_samples)


def retry_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of retry rate to request rate over a five-minute sliding window."""
    return dashboard.retry_pressure(Dataset(spark, data_dir).metric_samples)


def rows_written_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of rows written per job and hour."""
    return dashboard.compute_hourly_rows_written(
        Dataset(spark, data_dir).metric_samples
    )


def alert_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six operational alerts per worker and scrape."""
    return alerts.evaluate_alerts(Dataset(spark, data_dir).metric_samples)
