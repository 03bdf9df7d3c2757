"""Import, repair and reset manifests."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.text import extract_group, matches
from courtledger.plans.logs.records import parse_distinct_records
from courtledger.plans.manifest.files import (
    MARK_KEY_COLUMNS,
    damaged_files,
    parse_marks,
    with_is_current,
)
from courtledger.session import checkpoint, run_concurrently
from courtledger.sources.table import Table, publish

LOG = logging.getLogger(__name__)

MARK_COMPLETED_PATTERN = "marked completed domain=([^ ]*) key=([^ ]*)"


def import_files(files: DataFrame, path: str) -> DataFrame:
    """Publish the completion marks of all checkpoint files to ``marks`` and return them.

    Corrupt files are listed in ``damaged_files``.
    """
    marks = parse_marks(with_is_current(files)).select(
        "file_id", "domain", "mark_key", "league_id", "completed_at", "is_current"
    )
    published, damaged_count = run_concurrently(
        files.sparkSession,
        lambda: publish(marks, f"{path}/marks"),
        lambda: publish(damaged_files(files), f"{path}/damaged_files").count(),
    )
    if damaged_count:
        LOG.warning(
            "%d progress files are damaged; see %s/damaged_files", damaged_count, path
        )
    return published


def extract_logged_marks(run_logs: DataFrame) -> DataFrame:
    """Extract completion marks from run logs, with their source log ID and line number."""
    message = F.col("message")
    records = parse_distinct_records(run_logs, containing=["marked completed"])
    return records.filter(matches(message, MARK_COMPLETED_PATTERN)).select(
        "league_id",
        extract_group(message, MARK_COMPLETED_PATTERN, 1).alias("domain"),
        extract_group(message, MARK_COMPLETED_PATTERN, 2).alias("mark_key"),
        F.col("logged_at").alias("completed_at"),
        "log_id",
        "line_no",
    )


def compute_mark_upserts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per mark with its latest timestamp and change type (inserted, refreshed or kept)."""
    combined = existing.select(
        *MARK_KEY_COLUMNS,
        F.col("completed_at").alias("old"),
        F.lit(True).alias("is_stored"),
    )
    combined = combined.unionByName(
        updates.select(*MARK_KEY_COLUMNS, F.col("completed_at").alias("new")),
        allowMissingColumns=True,
    )
    latest = F.greatest("old", "new")
    change_type = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(latest.eqNullSafe(F.col("old")), "kept")
        .otherwise("refreshed")
    )
    return (
        combined.groupBy(*MARK_KEY_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in ("old", "new", "is_stored")))
        .select(
            *MARK_KEY_COLUMNS, latest.alias("completed_at"), change_type.alias("change")
        )
    )


def upsert_marks(manifest: Table, updates: DataFrame, quarantine: Table) -> DataFrame:
    """Upsert marks into the manifest and return the result of :func:`compute_mark_upserts`.

    Marks with an empty domain or key go to ``quarantine``. After the initial full write, only
    changed marks are written to the manifest.
    """
    has_valid_key = (F.col("domain") != "") & (F.col("mark_key") != "")
    merged = checkpoint(
        compute_mark_upserts(manifest.read(), updates.filter(has_valid_key))
    )

    def write_manifest() -> None:
        if manifest.exists():
            manifest.replace(merged.filter(F.col("change") != "kept").drop("change"))
        else:
            manifest.overwrite(merged.drop("change"))

    run_concurrently(
        updates.sparkSession,
        write_manifest,
        lambda: quarantine.overwrite(updates.filter(~has_valid_key)),
    )
    return merged


def drop_domains(marks: DataFrame, domains: Sequence[str] | None = None) -> DataFrame:
    """Drop the marks of the given domains (all domains if ``None``) so they are reloaded."""
    return marks.filter(
        F.lit(False) if domains is None else ~F.col("domain").isin(*domains)
    )
