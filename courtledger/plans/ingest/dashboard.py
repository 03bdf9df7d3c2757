"""A player dashboard built from the published warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import total
from courtledger.functions.basketball import PLAYERS_ON_COURT
from courtledger.functions.lineup_ids import parse_player_ids
from courtledger.operators.rows import first_row, join_summary, with_non_inlined_column
from courtledger.plans.ingest.artifacts import (
    LINEUPS,
    PLAYER_TRACKING,
    PLAYERS,
    SEASON_TABLES,
    SEASON_PARTITION,
    SOURCE_ROW,
    SOURCE_SEASON,
    TEAMS,
    Artifact,
    filter_by_season,
    season_partition_value,
)
from courtledger.plans.ingest.run import ingest
from courtledger.plans.ingest.warehouse import Warehouse
from courtledger.plans.payloads.pulls import LEAGUE_SEASON_KEY
from courtledger.sources.landing import LandingZone
from courtledger.sources.literals import literal_dataframe
from courtledger.sources.table import Table

_TEAM_KEY = [*LEAGUE_SEASON_KEY, "team_id"]
_PLAYER_KEY = [*LEAGUE_SEASON_KEY, "player_id", "team_id"]


def player_dashboard(warehouse: Warehouse, season: str | None = None) -> DataFrame:
    """Join each player's stats with their team's record, tracking stats and lineup minutes.

    League and season come from the source pull. Rows with a null key are dropped, and the rest
    are deduplicated by key, keeping the first row in response order.
    """

    def read_deduplicated(artifact: Artifact, key: list[str]) -> DataFrame:
        df = warehouse.table(artifact).read().withColumn("season", F.col(SOURCE_SEASON))
        return first_row(
            filter_by_season(df, season).dropna(subset=key), key, [SOURCE_ROW]
        )

    players = read_deduplicated(PLAYERS, _PLAYER_KEY).select(
        *_PLAYER_KEY, "player_name", "gp", "min_played", "pts"
    )
    teams = read_deduplicated(TEAMS, _TEAM_KEY).select(*_TEAM_KEY, "team_name", "w_pct")
    total_miles = (F.col("gp") * F.col("dist_miles")).alias("total_miles")
    tracking = read_deduplicated(PLAYER_TRACKING, _PLAYER_KEY).select(
        *_PLAYER_KEY, "avg_speed", total_miles
    )
    lineup_totals = (
        with_non_inlined_column(
            read_deduplicated(LINEUPS, [*_TEAM_KEY, "group_id"]),
            "members",
            parse_player_ids("group_id"),
        )
        .filter(F.array_size("members") == PLAYERS_ON_COURT)
        .withColumn("player_id", F.explode("members"))
        .groupBy(*_PLAYER_KEY)
        .agg(
            F.count("*").alias("n"),
            total(F.col("gp") * F.col("min_played")).alias("minutes"),
        )
    )
    return (
        players.join(tracking, _PLAYER_KEY, "left")
        .join(lineup_totals, _PLAYER_KEY, "left")
        .transform(join_summary, teams, _TEAM_KEY, "left")
        .select(
            *players.columns,
            "team_name",
            "w_pct",
            "avg_speed",
            "total_miles",
            F.zeroifnull("n").alias("n_units"),
            F.zeroifnull("minutes").alias("unit_minutes"),
        )
    )


def refresh(
    payloads: LandingZone | DataFrame,
    warehouse: Warehouse,
    season: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the four season tables, then publish and return the dashboard for one or all seasons.

    A failed pull is quarantined without blocking the others. Reruns skip pulls marked complete.
    """
    ingest(payloads, warehouse, SEASON_TABLES, season, run_id)
    spark = warehouse.spark
    table = Table(
        spark,
        f"{warehouse.path}/player_dashboard",
        key=["season"],
        partition_by=SEASON_PARTITION,
    )
    dashboard = player_dashboard(warehouse, season).select(
        "*", season_partition_value(F.col("season"))
    )
    if season is None:
        table.overwrite(dashboard)
    else:
        table.replace(
            dashboard,
            clearing=literal_dataframe(spark, [{"season": season}], "season string"),
        )
    return filter_by_season(table.read(), season).drop(SEASON_PARTITION)
