"""Definitions of the seven published tables, their source pulls and their load order."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from courtledger.functions.text import matches
from courtledger.operators.cells import OTHER_CELLS, OTHER_HEADERS
from courtledger.plans.manifest.backlog import GAMES_DOMAIN
from courtledger.plans.payloads import pulls
from courtledger.sources import schemas

# Lineage columns identify each published row's source pull. The row's data may refer to another
# season or game, so a reload needs these columns to replace exactly what the earlier load wrote.
SOURCE_SEASON = "source_season"
SOURCE_GAME = "source_game_id"
SOURCE_ROW = "source_row"

# The partition column. It is never derived from response values, so bad data cannot corrupt a path.
SEASON_PARTITION = "shelf"


def season_partition_value(season: Column) -> Column:
    """Return the partition value: the season if formatted as ``YYYY-YY``, otherwise ``other``."""
    return (
        F.when(matches(season, r"\d{4}-\d\d"), season)
        .otherwise("other")
        .alias(SEASON_PARTITION)
    )


def filter_by_season(df: DataFrame, season: str | None) -> DataFrame:
    """Filter to one season using partition pruning, or return all rows if ``season`` is None."""
    if season is None:
        return df
    return df.filter(
        (F.col(SEASON_PARTITION) == season_partition_value(F.lit(season)))
        & (F.col("season") == season)
    )


@dataclass(frozen=True)
class Artifact:
    """A published table whose ``columns`` are parsed from the responses of an ``endpoint``.

    It is loaded from one pull per game or one per league season. Response columns not declared
    in ``columns`` are also published, as strings.
    """

    name: str
    endpoint: str
    columns: str
    per_game: bool = False

    @property
    def key(self) -> dict[str, str]:
        """The merge key columns, each mapped to its source column in the pull."""
        if self.per_game:
            return {SOURCE_GAME: "mark_key"}
        return {"league_id": "league_id", SOURCE_SEASON: "season"}

    @property
    def stored_schema(self) -> str:
        """The DDL schema: declared columns, undeclared headers and values, lineage and partition."""
        key_schema = f"league_id bigint, {SOURCE_SEASON} string"
        if self.per_game:
            key_schema = f"{SOURCE_GAME} string"
        return f"""{self.columns}, {OTHER_HEADERS} array<string>, {OTHER_CELLS} array<string>,
            {key_schema}, {SOURCE_ROW} int, {SEASON_PARTITION} string"""

    @property
    def stored_columns(self) -> list[str]:
        """The column names in :attr:`stored_schema`."""
        return DataType.fromDDL(self.stored_schema).names


BOX_SCORES = Artifact("games", pulls.BOX_SCORE, schemas.BOX_SCORES, per_game=True)
EVENTS = Artifact(
    "play_by_play", pulls.PLAY_BY_PLAY, schemas.PLAY_BY_PLAY, per_game=True
)

SCHEDULE = Artifact(
    "schedule",
    pulls.GAME_FINDER,
    f"""season string, season_id string, game_id string, team_id bigint, game_date string,
    matchup string, wl string, min_played int, {schemas.STAT_COLUMNS}""",
)

# Numeric columns that the API documents for its season tables. Values are per game
# unless ``per_mode`` specifies otherwise.
_RECORD_SCHEMA = "gp int, w int, l int, w_pct double, min_played double"
_STATS_SCHEMA = ", ".join(
    f"{name} double"
    for name in (*schemas.STATS, "fg_pct", "fg3_pct", "ft_pct", "blka", "pfd")
)

TEAMS = Artifact(
    "teams",
    pulls.TEAM_STATS,
    f"""season string, team_id bigint, team_name string, {_RECORD_SCHEMA}, {_STATS_SCHEMA},
    conference string, division string""",
)
PLAYERS = Artifact(
    "players",
    pulls.PLAYER_STATS,
    f"""season string, player_id bigint, player_name string, team_id bigint, age double,
    {_RECORD_SCHEMA}, {_STATS_SCHEMA}, dd2 int, td3 int, player_position string, off_rating double,
    def_rating double""",
)
PLAYER_TRACKING = Artifact(
    "player_tracking",
    pulls.PLAYER_TRACKING,
    f"""season string, player_id bigint, player_name string, team_id bigint, {_RECORD_SCHEMA},
    dist_feet double, dist_miles double, dist_miles_off double, dist_miles_def double,
    avg_speed double, avg_speed_off double, avg_speed_def double, touches double,
    time_of_poss double, elbow_touches double, elbow_touch_pts double, passes_made double,
    passes_received double, pt_measure_type string, per_mode string""",
)
LINEUPS = Artifact(
    "lineups",
    pulls.LINEUPS,
    f"""season string, group_set string, group_id string, team_id bigint, {_RECORD_SCHEMA}, {_STATS_SCHEMA},
    per_mode string""",
)

ARTIFACTS = {
    artifact.name: artifact
    for artifact in (
        SCHEDULE,
        BOX_SCORES,
        EVENTS,
        TEAMS,
        PLAYERS,
        PLAYER_TRACKING,
        LINEUPS,
    )
}


class Stage(NamedTuple):
    """A pull run for each league season. With ``stops_others``, its failure blocks later stages."""

    domain: str
    endpoint: str
    artifact: str | None
    subject: str = ""
    stops_others: bool = True


# The games domain has no season-level artifact: its stage only lists the games to load.
STAGES = (
    Stage("schedule", SCHEDULE.endpoint, SCHEDULE.name),
    Stage(GAMES_DOMAIN, pulls.GAME_FINDER, None),
    Stage("teams", TEAMS.endpoint, TEAMS.name),
    Stage("players", PLAYERS.endpoint, PLAYERS.name),
    Stage(
        "players",
        PLAYER_TRACKING.endpoint,
        PLAYER_TRACKING.name,
        subject="SpeedDistance",
    ),
    Stage("lineups", LINEUPS.endpoint, LINEUPS.name),
)
DOMAINS = tuple(dict.fromkeys(stage.domain for stage in STAGES))

# Stages per job: a single domain, all domains in order, or the four season tables independently.
ALL_DOMAINS = "all"
SEASON_TABLES = "season_tables"
JOBS = {
    **{
        domain: [stage for stage in STAGES if stage.domain == domain]
        for domain in DOMAINS
    },
    ALL_DOMAINS: STAGES,
    SEASON_TABLES: [
        stage._replace(stops_others=False)
        for stage in STAGES
        if stage.endpoint != pulls.GAME_FINDER
    ],
}
