"""Schema-agnostic extraction of response contents for any endpoint."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.json_values import (
    BOOLEANS,
    entries,
    integer_digits,
    get_field,
    string_value,
)
from courtledger.functions.text import to_snake_case
from courtledger.operators.envelope import usable, with_body_document
from courtledger.plans.payloads.pulls import (
    PULL_KEY,
    get_successful_responses,
    get_latest_responses,
)

# Request parameter values that mean "no filter".
UNSET_VALUES = ("", "0")


def _explode_result_sets(responses: DataFrame) -> DataFrame:
    exploded = usable(responses).select(
        "payload_id", "endpoint", F.posexplode("sets").alias("set_pos", "result_set")
    )
    return exploded.select(
        "payload_id", "endpoint", "set_pos", "result_set.*"
    ).withColumnRenamed("name", "set_name")


def build_result_set_catalog(payloads: DataFrame) -> DataFrame:
    """Return one row per result set of each usable response, with a snake-case ``table_name``.

    Duplicate names within a response are suffixed with ``_2``, ``_3`` and so on.
    """
    result_sets = _explode_result_sets(get_successful_responses(payloads)).withColumns(
        {
            "base_name": to_snake_case(F.col("set_name")),
            "n_columns": F.array_size("headers"),
            "n_rows": F.array_size("rows"),
        }
    )
    occurrence = F.row_number().over(
        Window.partitionBy("payload_id", "base_name").orderBy("set_pos")
    )
    return result_sets.select(
        "payload_id",
        "set_pos",
        "endpoint",
        "set_name",
        F.concat_ws("_", "base_name", F.when(occurrence > 1, occurrence)).alias(
            "table_name"
        ),
        (F.col("set_pos") == 0).alias("is_primary"),
        "n_columns",
        "n_rows",
    )


def flatten_cells(payloads: DataFrame) -> DataFrame:
    """Flatten each pull's latest response to one row per cell, with its header and JSON type."""
    cell = F.col("cell")
    text = F.col("text")
    literal = F.col("literal")
    is_boolean = literal.isin(*BOOLEANS)
    is_null = F.is_variant_null(cell)
    cell_type = (
        F.when(text.isNotNull(), "string")
        .when(is_null, "null")
        .when(is_boolean, "boolean")
        .otherwise("number")
    )
    return (
        _explode_result_sets(get_latest_responses(payloads, PULL_KEY))
        .select("*", F.posexplode("rows").alias("row_pos", "row"))
        .select("*", F.posexplode(entries(F.col("row"))).alias("col_pos", "cell"))
        .withColumn("text", string_value(cell))
        .withColumn("literal", F.when(text.isNull() & ~is_null, F.to_json(cell)))
        .select(
            "payload_id",
            "set_pos",
            "row_pos",
            "col_pos",
            "set_name",
            F.get("headers", "col_pos").alias("header"),
            cell_type.alias("cell_type"),
            F.when(is_boolean, literal).otherwise(text).alias("text_value"),
            F.when(~is_boolean, literal.try_cast("double")).alias("number_value"),
        )
    )


def summarize_parameter_usage(payloads: DataFrame) -> DataFrame:
    """Count responses per endpoint, parameter and value, and flag values that apply a filter."""
    parameters = get_field(F.col("document"), "parameters").try_cast(
        "map<string, variant>"
    )
    value = F.col("value")
    text = F.coalesce(
        string_value(value),
        integer_digits(value),
        F.when(F.to_json(value).isin(*BOOLEANS), F.to_json(value)),
        F.when(F.is_variant_null(value), ""),
    )
    return (
        with_body_document(get_successful_responses(payloads))
        .select(
            "endpoint",
            "received_at",
            F.explode(parameters).alias("param_name", "value"),
        )
        .withColumn("param_value", text)
        .filter(F.col("param_value").isNotNull())
        .groupBy("endpoint", "param_name", "param_value")
        .agg(
            F.count("*").alias("responses"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("is_set", ~F.col("param_value").isin(*UNSET_VALUES))
    )
