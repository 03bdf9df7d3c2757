"""Column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often a lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    tmp_name = f"record_{uuid.uuid4().hex}"
    tmp_df = df.withColumn(tmp_name, struct_col)
    fields = tmp_df.schema[tmp_name].dataType.names
    return tmp_df.withColumns({field: F.col(tmp_name)[field] for field in fields}).drop(
        tmp_name
    )


def fold(n_folds: int) -> Column:
    """Assign each document to a fold: the CRC-32 of its id as a string, modulo ``n_folds``.

    Documents with a null id are assigned to fold 0.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds, F.lit(0)
    )
