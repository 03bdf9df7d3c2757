"""Audit queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.audits import completeness, keys
from courtledger.plans.manifest.files import current_marks
from courtledger.sources.dataset import Dataset


def publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that published, failed and pending games sum to the scheduled count."""
    dataset = Dataset(spark, data_dir)
    return completeness.audit_publish_completeness(
        dataset.team_games,
        dataset.box_scores,
        dataset.play_by_play,
        current_marks(dataset.checkpoint_files),
    )


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player rows to team totals and reconcile them with the schedule and play-by-play."""
    dataset = Dataset(spark, data_dir)
    return completeness.reconcile_box_scores(
        dataset.box_scores, dataset.team_games, dataset.play_by_play
    )


def artifact_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the published tables for duplicate keys and unknown games, players and teams."""
    return keys.audit_keys(Dataset(spark, data_dir))
