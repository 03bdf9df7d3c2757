"""Tests for response envelope validation and parsing. All malformed bodies are synthetic."""

import json

import pytest

from courtledger.operators.cells import (
    columns_from_schema,
    flatten_extra_columns,
    explode_primary_rows,
)
from courtledger.operators.envelope import usable
from courtledger.plans.payloads import contents, listings, validation
from tests.support.made_up import (
    BOX,
    FINDER,
    make_envelope,
    payloads,
    response,
    result_set,
)
from tests.support.tables import collect_sorted_tuples

VALID_RESULT_SET = result_set(["A", "B"], [1, "x"], [2.5, None])

VERDICT_CASES = {
    "two sets": (make_envelope(VALID_RESULT_SET, VALID_RESULT_SET), "ok", None, None),
    "no rows": (make_envelope(result_set(["A"])), "ok", None, None),
    "lone set": (json.dumps({"resultSet": VALID_RESULT_SET}), "ok", None, None),
    "text that looks nested": (
        make_envelope(result_set(["A"], ["[1]"], ["{}"])),
        "ok",
        None,
        None,
    ),
    "last name counts": (
        '{"resultSets": 1, ' + make_envelope(VALID_RESULT_SET)[1:],
        "ok",
        None,
        None,
    ),
    "no body": (None, "not_json", None, None),
    "cut off": (make_envelope(VALID_RESULT_SET)[:-1], "not_json", None, None),
    "trailing text": (make_envelope(VALID_RESULT_SET) + " x", "not_json", None, None),
    "list": ("[]", "not_object", None, None),
    "null is present": (
        json.dumps({"resultSets": None, "resultSet": VALID_RESULT_SET}),
        "bad_container",
        None,
        None,
    ),
    "no container": ("{}", "no_sets", None, None),
    "no objects": (make_envelope(1, []), "no_sets", None, None),
    "empty name": (
        make_envelope("ignored", VALID_RESULT_SET, VALID_RESULT_SET | {"name": ""}),
        "bad_name",
        1,
        None,
    ),
    "numeric name": (
        make_envelope(VALID_RESULT_SET | {"name": 5}),
        "bad_name",
        0,
        None,
    ),
    "rows as object": (
        make_envelope(VALID_RESULT_SET | {"rowSet": {}}),
        "bad_field",
        0,
        None,
    ),
    "numeric header": (make_envelope(result_set(["A", 1])), "bad_header", 0, None),
    "width before nesting": (
        make_envelope(result_set(["A"], [[]], [1, 2])),
        "bad_row",
        0,
        1,
    ),
    "row as text": (make_envelope(result_set(["A"], "x")), "bad_row", 0, 0),
    "empty object": (make_envelope(result_set(["A"], [1], [{}])), "nested_cell", 0, 1),
    "empty list": (
        make_envelope(VALID_RESULT_SET, result_set(["A"], [[]])),
        "nested_cell",
        1,
        0,
    ),
}


@pytest.fixture(scope="module")
def screened(spark, tmp_path_factory):
    responses = [
        response(BOX, body, case) for case, (body, *_) in VERDICT_CASES.items()
    ]
    payloads_df = payloads(
        spark, *responses, *responses, response(BOX, "busy", "error", http_status=503)
    )
    return validation.validate_and_publish(
        payloads_df, str(tmp_path_factory.mktemp("screened"))
    ).collect()


@pytest.mark.parametrize("case", VERDICT_CASES)
def test_first_validation_error_determines_verdict_and_routing(screened, case):
    (row,) = (row for row in screened if row.subject == case)
    assert (row.body, row.verdict, row.set_pos, row.row_pos) == VERDICT_CASES[case]
    assert row.shelf == ("accepted" if row.verdict == "ok" else "quarantine")


def test_validation_skips_http_error_responses(screened):
    assert len(screened) == len(VERDICT_CASES)


def test_duplicate_result_set_names_get_numeric_suffix(spark):
    result_sets = [
        result_set([], name=name)
        for name in ("TeamStats", "team_stats_2", "team_stats")
    ]
    catalog_df = contents.build_result_set_catalog(
        payloads(spark, response(BOX, make_envelope(*result_sets)))
    )
    names = [
        name for _, name in collect_sorted_tuples(catalog_df, "set_pos", "table_name")
    ]
    assert names == ["team_stats", "team_stats_2", "team_stats_2"]


def test_columns_map_to_first_matching_header(spark):
    body = make_envelope(
        result_set(["Pts", "MIN", "PTS"], ["7", "1:30", 9], [2**31, 5, 9]),
        VALID_RESULT_SET,
    )
    columns = columns_from_schema("pts int, min_played string, reb int")
    rows_df = explode_primary_rows(
        usable(payloads(spark, response(BOX, body))), ["row_pos"], columns
    )
    assert collect_sorted_tuples(rows_df) == [
        (0, 7, "1:30", None),
        (1, None, "5", None),
    ]


def test_extra_headers_avoid_column_name_collisions(spark):
    headers = ["min", "min_played", "league_id", "_version", "", "pace", "PACE"]
    responses = usable(
        payloads(spark, response(BOX, make_envelope(result_set(headers, [*"abcdefg"]))))
    )
    columns = columns_from_schema("min_played string")
    flat_df = flatten_extra_columns(
        explode_primary_rows(responses, ["league_id"], columns, keep_others=True)
    )
    assert flat_df.first().asDict() == {
        "league_id": 1,
        "min_played": "a",
        "header_": "e",
        "header__version": "d",
        "header_league_id": "c",
        "header_min_played": "b",
        "pace": "f",
        "pace_2": "g",
    }


def test_lists_games_in_first_seen_order_from_first_result_set_with_ids(spark):
    rows = [
        [0, "b"],
        [0],
        "x",
        [0, None],
        [0, 17],
        [0, "b"],
        [0, 1.5],
        [0, True],
        [0, "a", "long"],
    ]
    body = make_envelope(
        result_set(["game_id"], ["z"]), result_set(["N", "GAME_ID"], *rows)
    )
    older_response = response(FINDER, make_envelope(result_set(["GAME_ID"], ["old"])))
    games_df = listings.listed_games(
        payloads(spark, response(FINDER, body, second=1), older_response)
    )
    assert collect_sorted_tuples(games_df, "game_pos", "game_id", "first_row") == [
        (1, "b", 0),
        (2, "17", 4),
        (3, "a", 8),
    ]
