"""Compare every query that has an exact result with an independent reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from courtledger.catalog import get_named_queries, load_sql_definitions
from tests.support.brute_force import BruteForceOracle
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)

QUERIES = get_named_queries()
SQL_DEFINITIONS = load_sql_definitions()
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(BruteForceOracle, name)]


class Result(NamedTuple):
    types: dict[str, str]
    plan: str
    rows: list[dict]


@pytest.fixture(scope="module")
def started(request, spark, splitting_spark, folders):
    """Run the selected tests' queries concurrently, as one small query leaves most cores idle."""

    def run_query(name: str, tables: str) -> Result:
        df = QUERIES[name](
            splitting_spark if tables == "hostile" else spark, folders[tables]
        )
        return Result(dict(df.dtypes), get_physical_plan(df), collect_rows(df))

    callspecs = [
        item.callspec
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (spec.params["name"], spec.params["tables"]) for spec in callspecs
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, name, tables) -> Result:
    return started[name, tables].result()


@pytest.mark.parametrize("tables", ["small", "hostile"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(result, folders, name, tables):
    expected = run_sql(folders[tables], SQL_DEFINITIONS[name])
    assert list(result.types) == list(expected[0])
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("tables", ["small", "hostile"])
@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force_oracle(result, folders, name, tables):
    expected = list(getattr(BruteForceOracle(folders[tables], result.types), name)())
    assert expected
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("tables", ["small"])
@pytest.mark.parametrize("name", [*SQL_DEFINITIONS, *BRUTE_FORCE_QUERIES])
def test_query_plan_has_no_cross_join_or_python_udf(result, name, tables):
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in result.plan


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(result, name, tables):
    zero_filled_columns = {
        "metrics_exposition": "sample_value",
        "counter_lookup": "total",
    }
    if name in zero_filled_columns:
        assert {row[zero_filled_columns[name]] for row in result.rows} == {0}
    else:
        assert result.rows == []
