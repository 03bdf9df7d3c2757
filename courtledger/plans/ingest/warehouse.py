"""The warehouse directory that ingestion jobs write to."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from courtledger.functions.text import pad_game_id
from courtledger.operators.cells import flatten_extra_columns
from courtledger.operators.rows import first_row
from courtledger.plans.ingest.artifacts import (
    ARTIFACTS,
    BOX_SCORES,
    EVENTS,
    LINEUPS,
    PLAYER_TRACKING,
    PLAYERS,
    SCHEDULE,
    SEASON_PARTITION,
    SOURCE_GAME,
    SOURCE_ROW,
    SOURCE_SEASON,
    TEAMS,
    Artifact,
    season_partition_value,
)
from courtledger.plans.manifest.files import (
    MARK_KEY_COLUMNS,
    MARK_SCHEMA,
    current_marks,
)
from courtledger.plans.players.lines import ROSTER_KEY
from courtledger.plans.players.tracking import SPEED_DISTANCE
from courtledger.plans.scaling import TOTALS
from courtledger.plans.teams.games import TEAM_SEASON_KEY
from courtledger.sources import schemas
from courtledger.sources.csv_artifacts import CsvArtifacts
from courtledger.sources.dataset import Dataset
from courtledger.sources.table import Table

_QUARANTINE_SCHEMA = (
    "league_id bigint, season string, domain string, mark_key string, reason string"
)
_RUNS_SCHEMA = """
    run_id string, job string, league_id bigint, season string, outcome string,
    rows_written bigint, finished_at timestamp"""


@dataclass(frozen=True)
class Warehouse:
    """The published tables with their manifest, quarantine and run history.

    If ``adopting`` is set, the warehouse is seeded from that dataset's schedule, box scores, events
    and checkpoint files. They are never modified, and are not copied until :meth:`compact`.

    The tables retain every source row. The reporting views drop rows with null key columns and
    deduplicate season tables, keeping the first row per key.
    """

    spark: SparkSession
    path: str
    adopting: Dataset | None = None

    @property
    def manifest(self) -> Table:
        """The manifest, with one entry per loaded pull or game."""
        load_seed = (
            (lambda: current_marks(self.adopting.checkpoint_files))
            if self.adopting
            else None
        )
        return self._table("manifest", MARK_SCHEMA, MARK_KEY_COLUMNS, initial=load_seed)

    @property
    def quarantine(self) -> Table:
        """The pulls and games whose latest load failed, with the failure reason."""
        return self._table(
            "quarantine", _QUARANTINE_SCHEMA, [*MARK_KEY_COLUMNS, "season"]
        )

    @property
    def runs(self) -> Table:
        """The run history, with one success or error record per run and league season."""
        return self._table("runs", _RUNS_SCHEMA, ["run_id"])

    @property
    def metric_events(self) -> Table:
        """The monitoring counter increments recorded by each run."""
        return self._table("metric_events", schemas.METRIC_EVENTS, ["worker"])

    @property
    def team_games(self) -> DataFrame:
        """Reporting view of the published schedule."""
        df = self.table(SCHEDULE).read()
        typed_df = df.withColumn("game_date", F.col("game_date").try_cast("date"))
        return typed_df.dropna(subset=["season", "game_id", "team_id", "game_date"])

    @property
    def box_scores(self) -> DataFrame:
        """Reporting view of the published box scores."""
        df = self.table(BOX_SCORES).read()
        return df.dropna(subset=["season", "game_id", "team_id", "player_id"])

    @property
    def play_by_play(self) -> DataFrame:
        """Reporting view of the published play-by-play events."""
        df = self.table(EVENTS).read()
        return df.dropna(
            subset=["season", "game_id", "eventnum", "eventmsgtype", "period_no"]
        )

    @property
    def teams(self) -> DataFrame:
        """Reporting view of each team as of its latest season."""
        return _conform_to_schema(self._one_each(TEAMS, ["team_id"]), schemas.TEAMS)

    @property
    def players(self) -> DataFrame:
        """Reporting view of the published players."""
        return _conform_to_schema(self._one_each(PLAYERS, ROSTER_KEY), schemas.PLAYERS)

    @property
    def player_tracking(self) -> DataFrame:
        """Reporting view of the published tracking statistics, as season totals."""
        df = self._one_each(PLAYER_TRACKING, ROSTER_KEY, pt_measure_type=SPEED_DISTANCE)
        return _per_game_to_totals(df, schemas.PLAYER_TRACKING, but="avg_speed")

    @property
    def lineups(self) -> DataFrame:
        """Reporting view of the published lineups, as season totals."""
        return _per_game_to_totals(
            self._one_each(LINEUPS, [*TEAM_SEASON_KEY, "group_id"]), schemas.LINEUPS
        )

    def table(self, artifact: Artifact) -> Table:
        """Return an artifact's published table, partitioned by season."""
        is_seeded = self.adopting and (artifact.per_game or artifact == SCHEDULE)
        return self._table(
            artifact.name,
            artifact.stored_schema,
            list(artifact.key),
            initial=(lambda: self._adopted_rows(artifact)) if is_seeded else None,
            partition_by=SEASON_PARTITION,
        )

    def flat(self, artifact: Artifact) -> DataFrame:
        """Return a published table flattened to one column per source header."""
        df = self.table(artifact).read()
        return flatten_extra_columns(
            df.drop(SOURCE_GAME, SOURCE_SEASON, SOURCE_ROW, SEASON_PARTITION)
        )

    def export(self, artifact: Artifact, exports: CsvArtifacts) -> str:
        """Export a published table as a CSV artifact of the same name and return its directory."""
        return exports.write(self.flat(artifact), artifact.name)

    def compact(self) -> None:
        """Compact each table into one version, after which the seed dataset is no longer read."""
        published_tables = map(self.table, ARTIFACTS.values())
        for table in (
            *published_tables,
            self.manifest,
            self.quarantine,
            self.runs,
            self.metric_events,
        ):
            table.compact()

    def _table(
        self, name: str, schema: str, key_columns: list[str], **options
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, key_columns, **options)

    def _adopted_rows(self, artifact: Artifact) -> DataFrame:
        return to_published_format(get_input_table(self.adopting, artifact), artifact)

    def _one_each(
        self, artifact: Artifact, key_columns: list[str], **defaults: str
    ) -> DataFrame:
        df = self.table(artifact).read().dropna(subset=key_columns).fillna(defaults)
        return first_row(
            df,
            [*key_columns, *defaults],
            [F.desc(SOURCE_SEASON), "league_id", SOURCE_ROW],
        )


def get_input_table(dataset: Dataset, artifact: Artifact) -> DataFrame:
    """Return the input table that corresponds to an artifact."""
    name_overrides = {SCHEDULE: "team_games", BOX_SCORES: "box_scores"}
    return getattr(dataset, name_overrides.get(artifact, artifact.name))


def to_published_format(df: DataFrame, artifact: Artifact) -> DataFrame:
    """Convert rows with no source pull to the stored schema, deriving keys from their columns."""
    source_columns = {SOURCE_SEASON: F.col("season")}
    if artifact.per_game:
        source_columns = {"game_id": pad_game_id(), SOURCE_GAME: pad_game_id()}
    keyed_df = df.withColumns(
        source_columns | {SEASON_PARTITION: season_partition_value(F.col("season"))}
    )
    return _conform_to_schema(keyed_df, artifact.stored_schema)


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)

    def cast_column(name: str, data_type: DataType) -> Column:
        return (
            (F.col(name) if name in existing_columns else F.lit(None))
            .try_cast(data_type)
            .alias(name)
        )

    return df.select(
        *(cast_column(field.name, field.dataType) for field in DataType.fromDDL(schema))
    )


def _per_game_to_totals(
    df: DataFrame, schema: str, but: str | None = None
) -> DataFrame:
    """Multiply per-game stats, except ``but``, by games played, rounding integer schema fields."""
    multiplier = F.when(F.col("per_mode") == TOTALS, 1).otherwise(F.col("gp"))
    stat_columns = {name for name, dtype in df.dtypes if dtype == "double"} - {but}
    totals = {}
    for field in DataType.fromDDL(schema):
        if field.name in stat_columns:
            total = F.col(field.name) * multiplier
            totals[field.name] = (
                F.round(total) if field.dataType == IntegerType() else total
            )
    return _conform_to_schema(df.withColumns(totals), schema)
