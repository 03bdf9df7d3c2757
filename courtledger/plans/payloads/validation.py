"""Validation of landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.json_values import (
    entries,
    has_nested_entry,
    is_nested,
    list_length,
)
from courtledger.operators.envelope import (
    first_index,
    validate_responses,
    with_result_sets,
)
from courtledger.plans.payloads.pulls import get_successful_responses
from courtledger.sources.table import Table

ACCEPTED = "ok"


def with_verdicts(payloads: DataFrame) -> DataFrame:
    """Return each successful response with its ``verdict`` and the position of its first error."""
    return validate_responses(get_successful_responses(payloads)).select(
        *payloads.columns,
        F.coalesce("fault.verdict", F.lit(ACCEPTED)).alias("verdict"),
        "fault.set_pos",
        "fault.row_pos",
    )


def validate_and_publish(payloads: DataFrame, path: str) -> DataFrame:
    """Write each successful response, with body and verdict, to ``accepted`` or ``quarantine``.

    These are partitions of one table, so each body is parsed once and both are published together.
    """
    partition = F.when(F.col("verdict") == ACCEPTED, "accepted").otherwise("quarantine")
    table = Table(payloads.sparkSession, path, partition_by="shelf")
    table.overwrite(with_verdicts(payloads).withColumn("shelf", partition))
    return table.read()


def find_row_violations(payloads: DataFrame) -> DataFrame:
    """Find rows that are not lists, do not match the header count, or contain a nested cell."""
    result_sets = with_result_sets(get_successful_responses(payloads)).select(
        "payload_id", F.posexplode("sets").alias("set_pos", "result_set")
    )
    sets_with_headers = result_sets.filter(
        F.col("result_set.headers").isNotNull()
    ).select(
        "payload_id",
        "set_pos",
        F.col("result_set.name").alias("set_name"),
        F.array_size("result_set.headers").alias("expected_width"),
        "result_set.rows",
    )
    row = F.col("row")
    row_shapes = sets_with_headers.select(
        "*", F.posexplode("rows").alias("row_pos", "row")
    ).withColumns(
        {
            "actual_width": list_length(row),
            "first_nested_pos": F.when(
                has_nested_entry(row), first_index(entries(row), is_nested)
            ),
        }
    )
    actual_width = F.col("actual_width")
    expected_width = F.col("expected_width")
    violation = (
        F.when(actual_width.isNull(), "not_a_list")
        .when(actual_width < expected_width, "too_short")
        .when(actual_width > expected_width, "too_long")
        .when(F.col("first_nested_pos").isNotNull(), "nested_cell")
    )
    return row_shapes.select(
        "payload_id",
        "set_pos",
        "row_pos",
        "set_name",
        violation.alias("violation"),
        expected_width,
        actual_width,
        "first_nested_pos",
    ).filter(F.col("violation").isNotNull())
