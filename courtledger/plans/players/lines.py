"""Filtering, deduplication and aggregation of player box score rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import total
from courtledger.functions.basketball import PLAYERS_ON_COURT, clock_seconds
from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.running import (
    UNBOUNDED_FRAME,
    running_total,
    with_running_aggregates,
)
from courtledger.plans.teams.games import TEAM_GAME_KEY

PLAYER_GAME_KEY = ["game_id", "player_id"]
PLAYER_SEASON_KEY = ["season", "player_id"]
ROSTER_KEY = ["season", "player_id", "team_id"]


def filter_played_rows(box_scores: DataFrame, *columns: Column | str) -> DataFrame:
    """Return rows with parseable minutes, with ``seconds`` and ``columns``, keeping duplicates."""
    seconds = clock_seconds("min_played").alias("seconds")
    rows = box_scores.select("game_id", *ROSTER_KEY, seconds, *columns)
    return rows.filter(F.col("seconds").isNotNull())


def deduplicate_played_rows(
    box_scores: DataFrame, *columns: Column | str, by: Sequence[str] = ("player_id",)
) -> DataFrame:
    """Deduplicate :func:`filter_played_rows` output, partitioned on ``by`` for downstream use."""
    order_by = [name for name in PLAYER_GAME_KEY if name not in by]
    return with_running_aggregates(
        filter_played_rows(box_scores, *columns),
        by,
        order_by,
        hot=HotGroups.among(box_scores, by),
    )


def with_team_and_game_totals(
    box_scores: DataFrame,
    stats: Sequence[str],
    team_sums: Mapping[str, Column],
    game_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add team and game totals to played rows, filling null stats with 0.

    ``floor_share`` is the fraction of the team's game time that the player was on court.
    """
    hot_groups = HotGroups.among(box_scores, ["game_id"])

    def with_sums(
        df: DataFrame, by: Sequence[str], sums: Mapping[str, Column]
    ) -> DataFrame:
        aggregates = {
            name: running_total(value, UNBOUNDED_FRAME) for name, value in sums.items()
        }
        return with_running_aggregates(
            df, by, ["player_id"], aggregates, hot=hot_groups
        )

    player_games = filter_played_rows(box_scores.fillna(0, list(stats)), *stats)
    if game_sums:
        player_games = with_sums(player_games, ["game_id"], game_sums)
    player_games = with_sums(
        player_games, TEAM_GAME_KEY, {**team_sums, "team_seconds": F.col("seconds")}
    )
    floor_share = F.try_divide(PLAYERS_ON_COURT * F.col("seconds"), "team_seconds")
    return player_games.withColumn("floor_share", floor_share)


def minutes() -> Column:
    """Return the ``min_played`` aggregate, summing whole seconds so threshold checks are exact."""
    return (F.sum("seconds") / 60).alias("min_played")


def aggregate_player_stats(
    box_scores: DataFrame, by: list[str], *stats: str
) -> DataFrame:
    """Aggregate deduplicated played rows into ``gp``, ``min_played`` and stat totals per group."""
    sums = (total(stat).alias(stat) for stat in stats)
    player_games = deduplicate_played_rows(box_scores, *stats)
    return player_games.groupBy(*by).agg(F.count("*").alias("gp"), minutes(), *sums)


def roster(players: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct rows of season, player, team and the given columns."""
    return players.select(*ROSTER_KEY, *columns).distinct()
