"""Fuzzed and empty copies of the input tables for edge-case testing.

All corruption is synthetic. Key columns stay populated, and rows that share a key remain
exact duplicates; no other data invariants are preserved.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.tables import TABLES

NON_FINITE = (None, 0.0, -1.5, math.nan, math.inf, -math.inf)
CLOCKS = (
    None,
    "",
    "0:00",
    "5:00",
    "5:01",
    "999:99",
    "1000:00",
    "5:0",
    " 5:00",
    "5:00\n",
    "٥:٠٠",
)
TEXTS = (
    None,
    "",
    " ",
    ' a, "b"\\ ',
    "x\r\ny\rz\n",
    "#note",
    "\\",
    '"',
    "null",
    "\ttab\t",
    "Ǆé😀",
)
SEASONS = ("2025-26", "2022-23", "1999-00", "2024-26", "", "2021/22")

EDGE_CASE_VALUES = {
    "payloads": {
        "http_status": (None, 200, 200, 204, 429, 500),
        "error_class": (None, "", "timeout", "HTTPError", "Timeout"),
    },
    "teams": {
        "conference": (None, "east", ""),
        "division": (None,),
        "team_name": TEXTS,
    },
    "players": {
        "player_name": TEXTS,
        "player_position": (None, "", "Unknown", "g"),
        "age": (*NON_FINITE, 100.0, 100.5, 24.9),
        "def_rating": NON_FINITE,
    },
    "player_tracking": dict.fromkeys(
        ("min_played", "avg_speed", "dist_miles", "dist_miles_def", "time_of_poss"),
        NON_FINITE,
    ),
    "lineups": {"min_played": NON_FINITE},
    "team_games": {
        "wl": (None, "", "w", "W", "L"),
        "matchup": (None, "A @ B", "A vs. B", "A @ B vs. C", "AvsB"),
        "season": SEASONS,
        "league_id": (100, 101, 999),
    },
    "box_scores": {
        "min_played": CLOCKS,
        "start_position": (None, "", " ", "G"),
        "player_name": TEXTS,
        "dnp_comment": TEXTS,
        "season": SEASONS,
        "team_id": (7300000000, 5),
    },
    "play_by_play": {
        "pctimestring": CLOCKS,
        "period_no": (-1, 0, 4, 7, 11),
        "eventmsgtype": (1, 2, 3, 4, 5, 8, 8, 99),
        "score": ("1-2", "12345 - 1", "007 - 0", "3 - 4\n", ""),
        "scoremargin": ("+3", "tie", "TIE", "-0", "0005", "12345", "2.0", ""),
        "homedescription": (None, "", "MISS 3PT"),
        "player1_team_id": (None, 5),
        "player1_id": (None, 7, 20000055),
        "player2_id": (None, 7, 20000055),
        "season": SEASONS,
    },
    "metric_events": {
        "amount": (*NON_FINITE, -0.0, 0.005, 10.0, 0.25),
        "metric": ("a\n", "_:", "api_requests_total", "api_request_duration_seconds"),
        "labels": (
            None,
            [],
            [None, {"label_name": None, "label_value": "x"}],
            [{"label_name": "z", "label_value": 'a"\\\n'}] * 2
            + [{"label_name": "a", "label_value": value} for value in ("é", "", None)],
        ),
    },
    "metric_samples": {"reading": (*NON_FINITE, 0.5, 1e6)},
}

KEYS = {
    "payloads": ("payload_id", "attempt"),
    "checkpoint_files": ("file_id",),
    "teams": ("team_id",),
    "players": ("player_id", "season", "team_id"),
    "player_tracking": ("player_id", "season", "team_id", "pt_measure_type"),
    "player_bios": ("player_id", "season"),
    "playoff_games": ("game_id",),
    "lineups": ("group_id", "season", "team_id"),
    "team_games": ("game_id", "team_id"),
    "box_scores": ("game_id", "player_id"),
    "play_by_play": ("game_id", "eventnum"),
    "run_logs": ("log_id", "line_no"),
    "metric_events": ("event_id",),
    "metric_samples": (
        "worker",
        "metric",
        "endpoint",
        "reason",
        "job",
        "artifact",
        "outcome",
        "scraped_at",
    ),
}

CELLS = (
    None,
    True,
    False,
    "",
    "abc",
    "12",
    "-7",
    "12.0",
    "12.5",
    "1e2",
    "[1]",
    "NaN",
    12.0,
    12.5,
    1e-7,
    -3,
    2**31,
    2**63,
    10**25,
    "0020000014",
    20000014,
)
BODIES = (
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"resultSets": []}',
    '{"resultSets": [1]}',
    '{"resultSets": {}}',
    '{"resultSet": 3}',
    '{"games": {"": 1, "é": null}, "": {"k": []}}',
    '{"games": {"a": "2026-02-30T00:00:00+00:00", "b": "2026-04-13T00:00:00Z"}, "teams": []}',
)
MESSAGES = (
    "",
    " ",
    "game",
    "game  failed: x",
    "game 1 failed: ",
    "game failed",
    "game 2 failed: a\nb\t ",
    "marked completed domain= key=k",
    "marked completed domain=d key=k x",
    "marked completed domain=games key=0020000002",
    "run.start subcommand= season=",
    "run.start subcommand=a season=b c",
    "run.failed",
    "retrying\tnow",
)
TIMESTAMPS = (
    "2026-02-29T00:00:00",
    "2026-04-13T24:00:00",
    "2026-04-13T10:00:60",
    "2026-03-08T02:30:00",
)


def _corrupt_result_set(result_set: dict, rng: random.Random) -> None:
    headers, rows = result_set.get("headers"), result_set.get("rowSet")
    if not (isinstance(headers, list) and headers and isinstance(rows, list)):
        return
    rows = [row for row in rows if isinstance(row, list) and row]
    for row in rows:
        if rng.random() < 0.4:
            row[rng.randrange(len(row))] = rng.choice(CELLS)
    if rng.random() < 0.5:
        col_pos = rng.randrange(len(headers))
        extra_headers = (
            "pts",
            "Season",
            "LEAGUE_ID",
            "a.b `c`",
            "",
            "_version",
            "MIN_PLAYED",
            "row_pos",
        )
        headers.insert(col_pos, rng.choice(extra_headers))
        for row in rows:
            row.insert(col_pos, rng.choice(CELLS))
    if rng.random() < 0.15:
        field, values = rng.choice(
            [
                ("name", ("", None, 5, "İstanbul\nTeamΣ")),
                ("headers", (None, "A", [None])),
                (
                    "rowSet",
                    (
                        None,
                        {},
                        [],
                        [None],
                        [*rows, {"a": 1}],
                        [[{}] * len(headers), []],
                    ),
                ),
            ]
        )
        result_set[field] = rng.choice(values)


def _corrupt_body(body: str | None, rng: random.Random) -> str | None:
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        return rng.choice(BODIES)
    if not isinstance(document, dict) or not document or rng.random() < 0.1:
        return rng.choice((*BODIES, body + "]", body + " x", body + ",1", body + body))
    if isinstance(document.get("parameters"), dict):
        document["parameters"]["Odd"] = rng.choice((*CELLS, [], {}, 0, "0"))
    if isinstance(document.get("resultSets"), list):
        for entry in document["resultSets"]:
            if isinstance(entry, dict):
                _corrupt_result_set(entry, rng)
        document["resultSets"].insert(0, rng.choice((None, "x", [])))
    text = json.dumps(
        document, indent=rng.choice((None, 1)), ensure_ascii=rng.random() < 0.5
    )
    duplicate_key = json.dumps(list(document)[-1])
    return f' {{{duplicate_key}: {{"old": 1}}, {text[1:]}\n'


def _corrupt_log_line(line: str, rng: random.Random) -> str:
    fields = line.split(" ", 4)
    if len(fields) < 5:
        return line
    field_pos, values = rng.choice(
        [
            (0, TIMESTAMPS),
            (1, ("info", "CRITICAL")),
            (2, ("corr=", "corr=-")),
            (3, ("",)),
        ]
        + [(4, MESSAGES)] * 4
    )
    fields[field_pos] = rng.choice(values)
    return " ".join(fields[: rng.choice((4, 5, 5, 5))])


def _corrupt_row(
    table: str, row: dict, int_columns: list[str], rng: random.Random
) -> dict:
    edge_cases = dict.fromkeys(int_columns, (None, 0)) | EDGE_CASE_VALUES.get(table, {})
    for column, values in edge_cases.items():
        if rng.random() < (0.01 if table == "play_by_play" else 0.04):
            row[column] = rng.choice(values)
    if "body" in row and rng.random() < 0.5:
        row["body"] = _corrupt_body(row["body"], rng)
    if rng.random() < 0.1:
        if table == "run_logs":
            row["log_line"] = _corrupt_log_line(row["log_line"], rng)
        elif table == "lineups":
            row["group_id"] += rng.choice(
                ("x", "-007", "-" + "9" * 19, "- 5", row["group_id"])
            )
        elif table == "team_games" and rng.random() < 0.3:
            row["game_id"] = rng.choice(
                ("0020000002", "0030000001", "002", "00200000021")
            )
        elif table == "metric_samples":
            row["scraped_at"] += timedelta(microseconds=rng.choice((-1, 1)))
        elif table == "metric_events":
            delay = timedelta(
                seconds=rng.choice((600, -9000)), microseconds=rng.choice((0, 1))
            )
            row["received_at"] = row["emitted_at"] + delay
    return row


def write_fuzzed_copy(source: str, target: Path, seed: int = 7) -> str:
    """Copy the tables with random corruption, duplicates (including a hot key) and shuffled rows."""
    rng = random.Random(seed)
    for table in TABLES:
        source_table, key_columns = (
            pq.read_table(f"{source}/{table}.parquet"),
            KEYS[table],
        )
        int_columns = [
            f.name
            for f in source_table.schema
            if f.type == pa.int32() and f.name not in key_columns
        ]
        corrupted_rows = (
            _corrupt_row(table, row, int_columns, rng)
            for row in source_table.to_pylist()
        )
        rows = list(
            {
                tuple(row[name] for name in key_columns): row for row in corrupted_rows
            }.values()
        )
        if table not in ("teams", "checkpoint_files"):
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), target / f"{table}.parquet"
        )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for table in TABLES:
        schema = pq.read_schema(f"{source}/{table}.parquet")
        pq.write_table(schema.empty_table(), target / f"{table}.parquet")
    return str(target)
