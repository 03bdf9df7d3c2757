"""Queries that replay the input tables through each streaming job, restarting between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.session import new_scratch_path
from courtledger.sources.dataset import Dataset
from courtledger.streaming.box_scores import LiveBoxScores
from courtledger.streaming.counter_windows import CounterWindows
from courtledger.streaming.game_completion import GameCompletion
from courtledger.streaming.run_activity import RunActivity


def stream_ingest_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return the box score table."""
    job = LiveBoxScores(spark, new_scratch_path(spark, "live-box-scores"))
    return job.replay(Dataset(spark, data_dir).payloads)


def stream_game_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return each game's completion state."""
    job = GameCompletion(spark, new_scratch_path(spark, "game-completion"))
    return job.replay(Dataset(spark, data_dir).payloads)


def stream_counter_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all metric events and return each counter's five-minute window totals."""
    job = CounterWindows(spark, new_scratch_path(spark, "counter-windows"))
    return job.replay(Dataset(spark, data_dir).metric_events)


def stream_run_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all log lines and return each run's activity sessions."""
    job = RunActivity(spark, new_scratch_path(spark, "run-activity"))
    return job.replay(Dataset(spark, data_dir).run_logs)
