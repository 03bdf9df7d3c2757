"""Manifest jobs and reports that run on a directory of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.times import format_utc
from courtledger.plans.manifest import backlog, files, maintenance, readiness
from courtledger.plans.payloads.listings import listed_games
from courtledger.session import new_scratch_path
from courtledger.sources.dataset import Dataset
from courtledger.sources.table import Table


def manifest_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the completion marks of all checkpoint files into a table."""
    checkpoint_files = Dataset(spark, data_dir).checkpoint_files
    return maintenance.import_files(
        checkpoint_files, new_scratch_path(spark, "manifest")
    )


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged completions into each league's manifest and return the merged marks."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "manifest")
    load_current_marks = partial(files.current_marks, dataset.checkpoint_files)
    merged = maintenance.upsert_marks(
        Table(
            spark,
            f"{output_dir}/manifest",
            key=files.MARK_KEY_COLUMNS,
            initial=load_current_marks,
        ),
        maintenance.extract_logged_marks(dataset.run_logs),
        quarantine=Table(spark, f"{output_dir}/rejected_marks"),
    )
    return merged.withColumn("completed_at", format_utc(F.col("completed_at")))


def manifest_reset(
    spark: SparkSession,
    data_dir: str,
    domains: tuple[str, ...] | None = ("players", "referees"),
) -> DataFrame:
    """Reset domains in every manifest, write the remaining marks as JSON and read them back."""
    latest_files = files.get_latest_files(Dataset(spark, data_dir).checkpoint_files)
    output_dir = new_scratch_path(spark, "progress-files")
    remaining_marks = maintenance.drop_domains(files.parse_marks(latest_files), domains)
    files.save_documents(remaining_marks, latest_files, output_dir)
    return files.parse_marks(files.read_documents(spark, output_dir)).select(
        *files.MARK_KEY_COLUMNS, "completed_text"
    )


def readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint file's status and whether its league's load can resume."""
    output_dir = new_scratch_path(spark, "output")
    report = readiness.check_readiness(
        Dataset(spark, data_dir).checkpoint_files, output_dir
    )
    if not report.output_writable:
        raise PermissionError(f"No load can run: {output_dir} cannot be written.")
    return report.files


def pending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed games that have not been loaded yet, in their original order."""
    dataset = Dataset(spark, data_dir)
    return backlog.get_pending_games(
        listed_games(dataset.payloads), files.current_marks(dataset.checkpoint_files)
    )


def unrecovered_failed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that failed in any run and are still not marked as loaded."""
    dataset = Dataset(spark, data_dir)
    return backlog.find_unrecovered_failures(
        dataset.run_logs, files.current_marks(dataset.checkpoint_files)
    )
