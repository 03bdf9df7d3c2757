"""Test data and helpers for the corpus tests. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.support import tables
from tests.support.tables import get_physical_plan, collect_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int = 80, letters: str = "aeinrst") -> str:
    """Generate random words, so that different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two WORDS",
    "12 34.5 --- !!!",
    "É é İ ß Σς 東京 🙂 joined too\x00nul\x1c\x85",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "la " * 60,
    "z" * 300_000,
    prose(0, 60_000),
]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, without starting a Python worker."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    return sorted(
        collect_rows(df), key=lambda row: (row[id_col] is not None, row[id_col])
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_sql(data_dir: str, statement: str) -> list[dict]:
    return tables.run_sql(data_dir, statement, ("documents", "benchmark", "pages"))


def assert_single_udf_pass(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
