"""Builders for small test inputs. All leagues, players, responses and log lines are synthetic."""

import itertools
import json

from pyspark.sql import DataFrame, SparkSession

from courtledger.sources import schemas
from courtledger.sources.literals import literal_dataframe

SEASON = "2025-26"
BOX = "boxscoretraditionalv2"
EVENTS = "playbyplayv2"
FINDER = "leaguegamefinder"

_ids = itertools.count(1)


def timestamp_at(second: int) -> str:
    """Return a timezone-naive ISO timestamp ``second`` seconds after midnight on a fixed date."""
    return f"2026-04-13T{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"


def result_set(headers, *rows, name="Results") -> dict:
    return {"name": name, "headers": headers, "rowSet": list(rows)}


def make_envelope(*result_sets) -> str:
    return json.dumps(
        {"resource": "test", "parameters": {}, "resultSets": list(result_sets)}
    )


def response(
    endpoint: str, body: str | None, subject: str = "", second: int = 0, **overrides
) -> dict:
    payload_id = next(_ids)
    return {
        "payload_id": payload_id,
        "request_id": payload_id,
        "attempt": 1,
        "league_id": 1,
        "season": SEASON,
        "endpoint": endpoint,
        "subject": subject,
        "received_at": timestamp_at(second) + "Z",
        "http_status": 200,
        "body": body,
    } | overrides


def listing(*game_ids, **overrides) -> dict:
    rows = ([game_id, team_id] for game_id in game_ids for team_id in (1, 2))
    return response(
        FINDER, make_envelope(result_set(["GAME_ID", "TEAM_ID"], *rows)), **overrides
    )


def make_box_score(game_id: str, *points: int, **overrides) -> dict:
    rows = ([game_id, player_id, pts] for player_id, pts in enumerate(points, 1))
    body = make_envelope(
        result_set(["GAME_ID", "PLAYER_ID", "PTS"], *rows), result_set(["PTS"], [99])
    )
    return response(BOX, body, game_id, **overrides)


def play_by_play(game_id: str, n_events: int = 3, **overrides) -> dict:
    rows = ([event_num, 1] for event_num in range(1, n_events + 1))
    return response(
        EVENTS,
        make_envelope(result_set(["EVENTNUM", "PERIOD"], *rows)),
        game_id,
        **overrides,
    )


def game(game_id: str, **overrides) -> list[dict]:
    """Build a game's box score (two players) and play-by-play (three events) responses."""
    return [
        make_box_score(game_id, 10, 20, **overrides),
        play_by_play(game_id, **overrides),
    ]


def make_season_responses(**overrides) -> list[dict]:
    """Build a single-row response for each of the team, player, tracking and lineup endpoints."""
    body = make_envelope(result_set(["TEAM_ID", "GP"], [1, 16]))
    subjects = {
        "teamstats": "",
        "playerstats": "",
        "ptstats": "SpeedDistance",
        "lineups": "",
    }
    return [
        response(f"leaguedash{name}", body, subjects[name], **overrides)
        for name in subjects
    ]


def payloads(spark: SparkSession, *responses: dict) -> DataFrame:
    return literal_dataframe(spark, responses, schemas.PAYLOADS)


def make_log_record(
    second: int, message: str, run: str = "r1", level: str = "INFO"
) -> str:
    return f"{timestamp_at(second)} {level} corr={run} jobs {message}"


def make_log_df(spark: SparkSession, *lines: str, log_id: int = 1) -> DataFrame:
    rows = [
        {"log_id": log_id, "line_no": line_no, "league_id": 1, "log_line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    return literal_dataframe(spark, rows, schemas.RUN_LOGS)


def make_metric_event(
    metric: str, amount, kind="inc", second=0, delay=0, **labels
) -> dict:
    return {
        "event_id": next(_ids),
        "worker": "w1",
        "emitted_at": timestamp_at(second) + "Z",
        "received_at": timestamp_at(second + delay) + "Z",
        "kind": kind,
        "metric": metric,
        "labels": [
            {"label_name": name, "label_value": value} for name, value in labels.items()
        ],
        "amount": amount,
    }


def metric_events(spark: SparkSession, *events: dict) -> DataFrame:
    return literal_dataframe(spark, events, schemas.METRIC_EVENTS)


def progress_files(
    spark: SparkSession, *leagues_and_bodies: tuple[int, str | None]
) -> DataFrame:
    """Build a DataFrame of checkpoint files with increasing ``saved_at`` timestamps."""
    rows = [
        {
            "file_id": file_id,
            "league_id": league,
            "saved_at": timestamp_at(file_id) + "Z",
            "body": body,
        }
        for file_id, (league, body) in enumerate(leagues_and_bodies, 1)
    ]
    return literal_dataframe(spark, rows, schemas.CHECKPOINT_FILES)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition to ``df`` that raises when evaluated, simulating a task failure."""
    failing_df = df.sparkSession.range(1).filter(
        "assert_true(id < 0, 'disk on fire') IS NULL"
    )
    return df.unionByName(failing_df.drop("id"), allowMissingColumns=True)
