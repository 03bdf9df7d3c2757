"""Parse and validate the stats API response envelope.

A body looks like ``{"resultSets": [{"name": ..., "headers": [...], "rowSet": [[...], ...]}]}``.
All transformations here are row-level, so parsing never requires a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.json_values import (
    has_nested_entry,
    is_nested,
    is_object,
    list_length,
    get_field,
)
from courtledger.operators.documents import with_document
from courtledger.operators.rows import with_non_inlined_column

HTTP_OK = 200

# Values of the wrong JSON type become null in this cast; only strings can be cast to BINARY.
_RAW_RESULT_SET_TYPE = (
    "struct<name: binary, headers: array<binary>, rowSet: array<variant>>"
)
RESULT_SET_TYPE = "struct<name: string, headers: array<string>, rows: array<variant>>"


def is_http_ok(status_col: str = "http_status") -> Column:
    """Return whether the HTTP status is 200; never null."""
    return F.col(status_col).eqNullSafe(HTTP_OK)


def first_index(array_col: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based index of the first element matching ``predicate``, or null if none."""
    position = F.array_position(F.transform(array_col, predicate), True).cast("int")
    return F.nullifzero(position) - 1


def parse_result_sets(container: Column) -> Column:
    """Parse a JSON array's objects into (name, headers, rows) structs; null if not an array."""
    raw_sets = container.try_cast(f"array<{_RAW_RESULT_SET_TYPE}>")
    return F.array_compact(raw_sets).cast(f"array<{RESULT_SET_TYPE}>")


def _result_set_container() -> Column:
    document = F.col("document")
    return F.coalesce(
        get_field(document, "resultSets"), get_field(document, "resultSet")
    )


def with_body_document(responses_df: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``document`` column for HTTP 200 responses."""
    return with_document(responses_df, F.when(is_http_ok(), F.col("body")))


def with_result_sets(responses_df: DataFrame) -> DataFrame:
    """Add ``document`` and its result ``sets`` without validating them.

    Non-string names and headers become null, as do ``headers`` and ``rows`` that are not arrays.
    Each row remains a single JSON value so that its cells are decoded only when needed.
    """
    single_set = (
        _result_set_container().try_cast(_RAW_RESULT_SET_TYPE).cast(RESULT_SET_TYPE)
    )
    sets = F.coalesce(
        parse_result_sets(_result_set_container()), F.array_compact(F.array(single_set))
    )
    return with_non_inlined_column(with_body_document(responses_df), "sets", sets)


def _validation_error(
    error_code: str, set_pos: Column | None = None, row_pos: Column | None = None
) -> Column:
    return F.struct(
        F.lit(error_code).alias("verdict"),
        F.lit(set_pos).cast("int").alias("set_pos"),
        F.lit(row_pos).cast("int").alias("row_pos"),
    )


def _validate_result_set(result_set: Column, set_pos: Column) -> Column:
    name = result_set["name"]
    headers = result_set["headers"]
    rows = result_set["rows"]

    def has_invalid_length(row: Column) -> Column:
        return ~list_length(row).eqNullSafe(F.array_size(headers))

    def check_rows(
        error_code: str, is_invalid: Callable[[Column], Column]
    ) -> tuple[Column, Column]:
        return F.exists(rows, is_invalid), _validation_error(
            error_code, set_pos, first_index(rows, is_invalid)
        )

    return (
        F.when(name.isNull() | (name == ""), _validation_error("bad_name", set_pos))
        .when(headers.isNull() | rows.isNull(), _validation_error("bad_field", set_pos))
        .when(F.exists(headers, F.isnull), _validation_error("bad_header", set_pos))
        .when(*check_rows("bad_row", has_invalid_length))
        .when(*check_rows("nested_cell", has_nested_entry))
    )


def _first_validation_error() -> Column:
    document, sets = F.col("document"), F.col("sets")
    return (
        F.when(
            F.array_size(sets) > 0,
            F.get(F.array_compact(F.transform(sets, _validate_result_set)), 0),
        )
        .when(document.isNull(), _validation_error("not_json"))
        .when(~is_object(document), _validation_error("not_object"))
        .when(
            _result_set_container().isNotNull() & ~is_nested(_result_set_container()),
            _validation_error("bad_container"),
        )
        .otherwise(_validation_error("no_sets"))
    )


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Validate responses, adding ``document``, ``sets``, ``fault`` and ``usable``.

    ``fault`` is the body's first validation error: an error code (``verdict``) plus ``set_pos``
    and ``row_pos`` where applicable. A response is usable if it has status 200 and no error.
    """
    validated_df = with_non_inlined_column(
        with_result_sets(responses_df), "fault", _first_validation_error()
    )
    return validated_df.withColumn("usable", F.col("fault").isNull())


def usable(responses_df: DataFrame) -> DataFrame:
    """Return the valid HTTP 200 responses with their parsed ``sets``."""
    return validate_responses(responses_df.filter(is_http_ok())).filter("usable")


def primary_result_set() -> Column:
    """Return the first result set in ``sets``, which is the one that is published."""
    return F.get("sets", 0)
