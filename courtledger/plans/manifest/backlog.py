"""Manifest lookups and the backlog of games that are not yet loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.text import extract_group, matches
from courtledger.plans.logs.records import LOG_ORDER, parse_distinct_records
from courtledger.plans.payloads.pulls import LEAGUE_SEASON_KEY

GAMES_DOMAIN = "games"
LEAGUE_GAME_KEY = ["league_id", "game_id"]

GAME_FAILURE_PATTERN = "game ([^ ]+) failed: (.*)"


def is_completed(marks: DataFrame, league_id: int, domain: str, mark_key: str) -> bool:
    """Return whether a league's pull or game is marked as loaded."""
    in_domain = (F.col("league_id") == league_id) & (F.col("domain") == domain)
    return not marks.filter(in_domain & (F.col("mark_key") == mark_key)).isEmpty()


def get_completed_games(marks: DataFrame) -> DataFrame:
    """Return the ``league_id`` and ``game_id`` of games marked as loaded."""
    game_marks = marks.filter(F.col("domain") == GAMES_DOMAIN)
    return game_marks.select("league_id", F.col("mark_key").alias("game_id"))


def get_pending_games(listed_games: DataFrame, marks: DataFrame) -> DataFrame:
    """Return listed games with no completion marker, numbered by ``pending_pos`` in listing order."""
    season_window = Window.partitionBy(*LEAGUE_SEASON_KEY)
    return (
        listed_games.withColumn("listed_games", F.max("game_pos").over(season_window))
        .join(get_completed_games(marks), LEAGUE_GAME_KEY, "left_anti")
        .withColumn(
            "pending_pos", F.row_number().over(season_window.orderBy("game_pos"))
        )
        .select(
            *LEAGUE_SEASON_KEY, "game_id", "game_pos", "pending_pos", "listed_games"
        )
    )


def find_unrecovered_failures(run_logs: DataFrame, marks: DataFrame) -> DataFrame:
    """Return games logged as failed in any run that still have no completion marker."""
    message = F.col("message")
    return (
        parse_distinct_records(run_logs, containing=[" failed: "])
        .filter(matches(message, GAME_FAILURE_PATTERN))
        .groupBy(
            "league_id",
            extract_group(message, GAME_FAILURE_PATTERN, 1).alias("game_id"),
        )
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("run_id").alias("runs"),
            F.min("logged_at").alias("first_failed_at"),
            F.max("logged_at").alias("last_failed_at"),
            extract_group(
                F.max_by(message, F.struct(*LOG_ORDER)), GAME_FAILURE_PATTERN, 2
            ).alias("last_cause"),
        )
        .join(get_completed_games(marks), LEAGUE_GAME_KEY, "left_anti")
    )
