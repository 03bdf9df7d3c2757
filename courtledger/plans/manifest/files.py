"""Progress files, each storing a league's manifest as one JSON document: ``{domain: {key: time}}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.json_values import string_value
from courtledger.functions.times import parse_utc
from courtledger.operators.documents import with_document
from courtledger.operators.rows import first_row, flag_matches
from courtledger.session import get_shuffle_partitions
from courtledger.sources.versions import VersionedFolder

MARK_KEY_COLUMNS = ["league_id", "domain", "mark_key"]
MARK_SCHEMA = "league_id bigint, domain string, mark_key string, completed_at timestamp"


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return each league's latest file, which serves as its manifest even if it is corrupt."""
    return first_row(files, ["league_id"], [F.desc("saved_at"), F.desc("file_id")])


def with_is_current(files: DataFrame) -> DataFrame:
    """Add ``is_current``, which flags the latest file for each league."""
    return flag_matches(files, get_latest_files(files), ["file_id"], "is_current")


def parse_marks(files: DataFrame) -> DataFrame:
    """Explode each file into one row per completion marker.

    Adds ``domain``, ``mark_key``, ``completed_text`` and ``completed_at``. A body or domain that is
    not a JSON object yields no markers. Markers are kept regardless of their value.
    """
    domains = F.col("document").try_cast("map<string, map<string, variant>>")
    return (
        with_document(files, F.col("body"))
        .select("*", F.explode(domains).alias("domain", "marks"))
        .select("*", F.explode("marks").alias("mark_key", "value"))
        .withColumn("completed_text", string_value(F.col("value")))
        .withColumn("completed_at", parse_utc(F.col("completed_text")))
        .drop("body", "document", "marks", "value")
    )


def current_marks(files: DataFrame) -> DataFrame:
    """Return the completion markers from every league's current manifest."""
    return parse_marks(get_latest_files(files)).select(
        *MARK_KEY_COLUMNS, "completed_at"
    )


def check_file_health(files: DataFrame) -> DataFrame:
    """Validate each file, replacing ``body`` with ``checkpoint_status`` and ``domains_tracked``.

    A file that never existed (null body) is healthy, as it indicates an initial load.
    """
    domain_count = F.array_size(
        F.map_keys(F.col("document").try_cast("map<string, struct<>>"))
    )
    return (
        with_document(files, F.col("body"))
        .withColumn(
            "domains_tracked", F.when(F.col("body").isNull(), 0).otherwise(domain_count)
        )
        .withColumn(
            "checkpoint_status", F.nvl2("domains_tracked", F.lit("ok"), F.lit("fail"))
        )
        .drop("body", "document")
    )


def damaged_files(files: DataFrame) -> DataFrame:
    """Return corrupt files that a load cannot resume from."""
    corrupt_files = check_file_health(files).filter(
        F.col("checkpoint_status") == "fail"
    )
    return corrupt_files.select("file_id", "league_id", "saved_at")


def _collect_sorted_map(key_col: str, value_col: str) -> Column:
    return F.map_from_entries(
        F.array_sort(
            F.collect_list(F.struct(key_col, value_col)),
            lambda left, right: F.when(left[key_col] < right[key_col], -1).otherwise(1),
        )
    )


def save_documents(marks: DataFrame, leagues: DataFrame, path: str) -> None:
    """Write one progress file per league with sorted keys, or ``{}`` if the league has no markers.

    ``marks`` must include ``completed_text``. Each file is a single JSON value, so this is the only
    place where a league's markers are collected into one row.
    """
    documents = (
        marks.groupBy("league_id", "domain")
        .agg(_collect_sorted_map("mark_key", "completed_text").alias("marks"))
        .groupBy("league_id")
        .agg(F.to_json(_collect_sorted_map("domain", "marks")).alias("body"))
    )
    files = (
        leagues.select("league_id")
        .distinct()
        .join(documents, "league_id", "left")
        .fillna("{}")
    )
    # Parallelize the write: each row becomes a file, so per-file overhead dominates the cost.
    files = files.repartition(get_shuffle_partitions(marks.sparkSession))
    VersionedFolder(marks.sparkSession, path).commit(
        files.write.partitionBy("league_id").text
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``league_id`` and ``body`` from the latest version written by :func:`save_documents`."""
    current_path = VersionedFolder(spark, path).current_path()
    if current_path is None:
        raise FileNotFoundError(f"No progress files have been saved in {path}.")
    return read_league_files(spark, current_path)


def read_league_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files in ``league_id=ID`` partition directories as ``league_id`` and ``body``."""
    league_id = F.regexp_extract("_metadata.file_path", r"/league_id=(-?\d+)/[^/]*$", 1)
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        league_id.cast("bigint").alias("league_id"), F.col("value").alias("body")
    )
