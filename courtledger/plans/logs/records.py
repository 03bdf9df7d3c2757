"""Parsing of ``TIME LEVEL corr=RUN LOGGER MESSAGE`` log records and their continuation lines."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.times import TIMESTAMP_PATTERN, parse_utc_prefix, utc_date
from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.rows import with_non_inlined_column
from courtledger.operators.running import previous_non_null, with_running_aggregates
from courtledger.session import checkpoint, run_concurrently
from courtledger.sources.table import publish

PROBLEM_LEVELS = ("WARNING", "ERROR", "CRITICAL")
LEVELS = ("DEBUG", "INFO", *PROBLEM_LEVELS)
RUN_PREFIX = "corr="
NO_RUN_ID = "-"

LINE_KEY = ["log_id", "line_no"]
LOG_ORDER = ["logged_at", *LINE_KEY]

_RECORD_START_PATTERN = (
    rf"\A{TIMESTAMP_PATTERN} (?:{'|'.join(LEVELS)}) {RUN_PREFIX}[^ ]+ [^ ]+ "
)


def _logged_at() -> Column:
    """Parse the timestamp of a line that starts a record; return null for other lines."""
    line = F.col("log_line")
    return F.when(line.rlike(_RECORD_START_PATTERN), parse_utc_prefix(line))


def _split_fields() -> Column:
    return F.split("log_line", " ", 5)


def _run(fields: Column) -> Column:
    return F.substr(F.get(fields, 2), F.lit(len(RUN_PREFIX) + 1))


def find_hot_runs(lines: DataFrame) -> HotGroups:
    """Find skewed runs with too many lines for one task, without validating the line format."""
    return HotGroups.among(
        lines.select(_run(_split_fields()).alias("run_id")), ["run_id"]
    )


def parse_records(lines: DataFrame, containing: Sequence[str] = ()) -> DataFrame:
    """Parse record lines into fields; ``run_id`` is null for records logged outside a run.

    If ``containing`` is given, only lines with at least one of those substrings are parsed.
    """
    if containing:
        lines = lines.filter(
            reduce(operator.or_, map(F.col("log_line").contains, containing))
        )
    records = with_non_inlined_column(lines, "logged_at", _logged_at()).dropna(
        subset="logged_at"
    )
    fields = F.col("fields")
    return with_non_inlined_column(records, "fields", _split_fields()).select(
        *LINE_KEY,
        "league_id",
        "logged_at",
        F.get(fields, 1).alias("level"),
        F.when(F.get(fields, 2) != RUN_PREFIX + NO_RUN_ID, _run(fields)).alias(
            "run_id"
        ),
        F.get(fields, 3).alias("logger"),
        F.get(fields, 4).alias("message"),
    )


def parse_distinct_records(
    lines: DataFrame, containing: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated output of :func:`parse_records`."""
    return parse_records(lines, containing).distinct()


def is_warning_or_above() -> Column:
    """Return whether a record's level is WARNING or higher."""
    return F.col("level").isin(*PROBLEM_LEVELS)


def get_continuation_lines(lines: DataFrame) -> DataFrame:
    """Return non-record lines with the ``record_line_no`` of the preceding record.

    ``record_line_no`` is null for lines before the first record in a file.
    """
    continuation_text = F.when(_logged_at().isNull(), F.col("log_line"))
    is_record = F.col("log_line").isNull()
    forward_filled = with_running_aggregates(
        lines.select(*LINE_KEY, continuation_text.alias("log_line")),
        ["log_id"],
        ["line_no"],
        {"record_line_no": previous_non_null(F.when(is_record, F.col("line_no")))},
    )
    return forward_filled.filter(~is_record)


def attach_record_details(lines: DataFrame, continuations: DataFrame) -> DataFrame:
    """Return records with continuation lines joined in ``detail`` and counted in ``extra_lines``."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "log_line")))
    details = (
        continuations.filter(F.col("record_line_no").isNotNull())
        .groupBy("log_id", "record_line_no")
        .agg(
            F.count("*").alias("extra_lines"),
            F.array_join(sorted_lines["log_line"], "\n").alias("detail"),
        )
        .withColumnRenamed("record_line_no", "line_no")
    )
    return (
        parse_distinct_records(lines)
        .join(details, LINE_KEY, "left")
        .fillna({"extra_lines": 0})
    )


def publish_records(lines: DataFrame, path: str) -> DataFrame:
    """Publish ``records``, partitioned by ``log_date``, and ``orphan_lines`` (no preceding record)."""
    continuations = checkpoint(get_continuation_lines(lines))
    records = attach_record_details(lines, continuations)
    dated_records = records.withColumn("log_date", utc_date(F.col("logged_at")))
    orphans = continuations.filter(F.col("record_line_no").isNull()).drop(
        "record_line_no"
    )
    published, _ = run_concurrently(
        lines.sparkSession,
        lambda: publish(dated_records, f"{path}/records", partition_by="log_date"),
        lambda: publish(orphans, f"{path}/orphan_lines"),
    )
    return published
