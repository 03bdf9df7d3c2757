"""Helpers for reading and comparing tables outside Spark."""

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

TABLES = (
    "payloads",
    "checkpoint_files",
    "teams",
    "players",
    "player_tracking",
    "lineups",
    "team_games",
    "box_scores",
    "play_by_play",
    "run_logs",
    "metric_events",
    "metric_samples",
    "player_bios",
    "playoff_games",
)


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute the query and return the partition keys and records written for each shuffle."""

    def walk_plan(node) -> Iterator[tuple[list[str], int]]:
        if node.nodeName() == "Exchange":
            partition_keys = re.findall(r"(\w+)#", node.outputPartitioning().toString())
            yield partition_keys, node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = TABLES
) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(row: dict, columns: list[str]) -> tuple:
    values = [row[name] for name in columns]
    non_float_key = [
        (0, 0) if v is None or isinstance(v, float) else (1, v) for v in values
    ]
    return non_float_key, [
        f"{v + 0.0:.6e}" if isinstance(v, float) else "" for v in values
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring order and comparing only the columns in ``actual``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    sort_key = partial(_sort_key, columns=columns)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n got    {actual_row}\n wanted {expected_row}"
