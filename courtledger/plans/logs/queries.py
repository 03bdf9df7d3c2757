"""Log reports built from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.logs import records, runs
from courtledger.session import new_scratch_path
from courtledger.sources.dataset import Dataset


def parse_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed log records, each with any traceback that follows it."""
    lines = Dataset(spark, data_dir).run_logs
    return records.publish_records(lines, new_scratch_path(spark, "logs")).drop(
        "log_date"
    )


def top_failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent final tokens of game failure log lines."""
    return runs.get_top_failure_suffixes(Dataset(spark, data_dir).run_logs)


def run_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's requests, warnings and errors in chronological order."""
    return runs.build_traces(Dataset(spark, data_dir).run_logs)


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome, activity counts and stall flag."""
    return runs.summarize_runs(Dataset(spark, data_dir).run_logs)
