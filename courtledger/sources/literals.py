"""Helpers for building small constant tables from literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_array(rows: Sequence[Mapping], schema: str) -> Column:
    """Build a literal array of structs from a small number of rows."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan. Unlike ``createDataFrame``, starts no Python worker."""
    return spark.range(0, 1, 1, 1).select(F.inline(literal_array(rows, schema)))
