"""Readiness checks for resuming loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.rows import join_summary
from courtledger.plans.manifest.files import check_file_health, get_latest_files
from courtledger.sources.folders import Folder


@dataclass(frozen=True)
class Readiness:
    """Status of the output directory and of each checkpoint file and its league."""

    output_writable: bool
    files: DataFrame

    def leagues_not_ready(self) -> DataFrame:
        """Return the leagues whose current checkpoint file is corrupt."""
        not_ready = self.files.filter(
            F.col("is_current") & (F.col("league_status") != "ready")
        )
        return not_ready.select("league_id", "file_id")

    def is_ready(self) -> bool:
        """Return whether the output directory is writable and every league can resume."""
        return self.output_writable and self.leagues_not_ready().isEmpty()


def check_readiness(files: DataFrame, output_path: str) -> Readiness:
    """Check output write access and derive each league's status from its latest checkpoint file."""
    status = F.when(F.col("checkpoint_status") == "ok", "ready").otherwise("not_ready")
    league_statuses = check_file_health(get_latest_files(files)).select(
        "league_id",
        F.col("file_id").alias("current_file_id"),
        status.alias("league_status"),
    )
    report = (
        check_file_health(files)
        .transform(join_summary, league_statuses, ["league_id"])
        .select(
            "file_id",
            "league_id",
            "checkpoint_status",
            "domains_tracked",
            (F.col("file_id") == F.col("current_file_id")).alias("is_current"),
            "league_status",
        )
    )
    return Readiness(Folder(files.sparkSession, output_path).is_writable(), report)
