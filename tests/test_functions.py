"""Edge case tests for column expressions."""

import json
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from courtledger.functions import (
    basketball,
    events,
    json_values,
    labels,
    lineup_ids,
    text,
    times,
)
from courtledger.sources.literals import literal_dataframe
from tests.support.tables import collect_rows


def assert_maps(spark, expression, cases, data_type="string"):
    inputs, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
    df = literal_dataframe(spark, [{"x": value} for value in inputs], f"x {data_type}")
    assert [row["y"] for row in collect_rows(df.select(expression.alias("y")))] == list(
        expected
    )


def test_snake_case_splits_words_and_acronyms(spark):
    cases = {
        "SeasonTotals": "season_totals",
        "GAME_ID": "game_id",
        "play_by_play": "play_by_play",
        "_Leading": "leading",
        "Trailing_": "trailing",
        "HTTPResponse": "http_response",
        "GPSFeed2Info": "gps_feed2_info",
        "Équipe Stats": "équipe _stats",
    }
    assert_maps(spark, text.to_snake_case(F.col("x")), cases)


def test_game_ids_are_padded_but_never_truncated(spark):
    cases = {
        "22500001": "0022500001",
        "002250000123": "002250000123",
        "": "0" * 10,
        None: None,
    }
    assert_maps(spark, text.pad_game_id("x"), cases)


def test_clock_seconds_parses_only_minutes_colon_seconds(spark):
    invalid = dict.fromkeys(
        ["1000:00", "5:0", " 5:00", "5:00\n", "-1:00", "٥:٠٠", "", None]
    )
    cases = {"0:00": 0, "12:05": 725, "999:99": 60039} | invalid
    assert_maps(spark, basketball.clock_seconds("x"), cases)


def test_elapsed_time_accounts_for_shorter_overtime_periods(spark):
    rows = [{"period_no": period, "pctimestring": "1:00"} for period in (0, 1, 4, 5, 6)]
    df = literal_dataframe(spark, rows, "period_no int, pctimestring string")
    elapsed = [
        row.elapsed for row in df.select(events.elapsed(events.clock())).collect()
    ]
    assert elapsed == [None, 660, 2820, 3120, 3420]


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    valid = {
        "2026-03-08T02:30:00+00:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "1969-12-31T23:59:59+00:00": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid = [
        "2026-02-29T00:00:00+00:00",
        "2026-01-01T24:00:00+00:00",
        "2026-01-01T00:00:00Z",
    ]
    timestamp = times.parse_utc(F.col("x"))
    assert_maps(spark, timestamp, valid | dict.fromkeys(invalid))
    assert_maps(
        spark,
        times.format_utc(timestamp),
        {iso_string: iso_string for iso_string in valid},
    )
    assert_maps(
        spark,
        times.utc_date(timestamp),
        {"2026-03-08T00:10:00+00:00": date(2026, 3, 8)},
    )


def test_lineup_ids_are_normalized(spark):
    cases = {
        "-12-3-7-": "-3-7-12-",
        "7-007-x-3": "-3-7-",
        "- 5-" + "9" * 19: "-",
        "": "-",
    }
    assert_maps(
        spark,
        lineup_ids.format_group_id(lineup_ids.parse_player_ids(F.col("x"))),
        cases,
    )


def test_label_text_is_sorted_and_escaped(spark):
    def make_labels(*pairs):
        return [{"label_name": name, "label_value": value} for name, value in pairs]

    cases = [
        (make_labels(("b", "1"), ("a", "2"), ("b", "1"), ("c", None)), '{a="2",b="1"}'),
        (make_labels(("a", 'x\\"\n')), r'{a="x\\\"\n"}'),
        ([], ""),
        (None, ""),
    ]
    data_type = "array<struct<label_name: string, label_value: string>>"
    assert_maps(
        spark, labels.label_text(labels.normalize_labels(F.col("x"))), cases, data_type
    )


def test_integer_sample_values_have_no_decimal_point(spark):
    cases = {3.0: "3", 2.5: "2.5", 1e15: "1000000000000000", 0.0: "0"}
    assert_maps(spark, labels.format_sample_value(F.col("x")), cases, "double")


def test_json_values_cast_to_target_type_or_null(spark):
    json_array = json.dumps(
        [12, "12", 12.0, "1e2", 12.5, " 12", "x", True, None, 10**25]
    )
    values = json_values.entries(F.parse_json(F.col("x")))
    integers = [12, 12, 12, 100, None, None, None, None, None, None]
    doubles = [12.0, 12.0, 12.0, 100.0, 12.5, None, None, None, None, 1e25]
    strings = ["12", "12", "12", "1e2", None, " 12", "x", None, None, str(10**25)]
    assert_maps(spark, json_values.as_integers(values), {json_array: integers})
    assert_maps(spark, json_values.as_doubles(values), {json_array: doubles})
    assert_maps(spark, json_values.as_strings(values), {json_array: strings})
