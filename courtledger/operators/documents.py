"""Parse JSON string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.operators.rows import with_non_inlined_column

_START_SENTINEL = "é"
_END_SENTINEL = "end of the document"

CHARSET_ERROR_MESSAGE = (
    "This JVM would garble non-ASCII text in JSON. "
    "Start it with LC_ALL=C.UTF-8 or -Dfile.encoding=UTF-8."
)


def with_document(df: DataFrame, json_col: Column) -> DataFrame:
    """Add ``document``: ``json_col`` parsed as a VARIANT, or null if not exactly one JSON value.

    Enables duplicate object keys in the session config; the last value for a key is kept.

    The input is wrapped in a JSON array between two sentinels. The end sentinel detects trailing
    content, which Spark's parser otherwise ignores. The start sentinel detects encoding errors:
    Spark decodes strings with the JVM's default charset, which may not be UTF-8 before Java 18.
    If that sentinel is altered, the task fails rather than publishing corrupted names.
    """

    def get_item(index: int, data_type: str) -> Column:
        return F.try_variant_get("document", f"$[{index}]", data_type)

    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = F.concat(
        F.lit(f'["{_START_SENTINEL}",'), json_col, F.lit(f',"{_END_SENTINEL}"]')
    )
    parsed_df = with_non_inlined_column(df, "document", F.try_parse_json(wrapped_json))
    value = F.when(
        get_item(0, "string") != _START_SENTINEL, F.raise_error(CHARSET_ERROR_MESSAGE)
    ).when(get_item(2, "string") == _END_SENTINEL, get_item(1, "variant"))
    return with_non_inlined_column(parsed_df, "document", value)
