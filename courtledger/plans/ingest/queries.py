"""Ingestion queries, each run against a directory of input tables using a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.plans.ingest import artifacts, dashboard
from courtledger.plans.ingest.artifacts import Artifact
from courtledger.plans.ingest.decisions import SKIPPED
from courtledger.plans.ingest.run import IngestRun, ingest
from courtledger.plans.ingest.warehouse import Warehouse
from courtledger.plans.metrics.events import aggregate_worker_counters
from courtledger.session import new_scratch_path
from courtledger.sources import schemas
from courtledger.sources.csv_artifacts import CsvArtifacts
from courtledger.sources.dataset import Dataset


def _create_scratch_warehouse(dataset: Dataset) -> Warehouse:
    return Warehouse(
        dataset.spark, new_scratch_path(dataset.spark, "warehouse"), adopting=dataset
    )


def _ingest_and_read(dataset: Dataset, job: str, artifact: Artifact) -> DataFrame:
    warehouse = _create_scratch_warehouse(dataset)
    ingest(dataset.payloads, warehouse, job)
    return warehouse.table(artifact).read()


def ingest_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each league season's landed game list and return the published schedule."""
    return _ingest_and_read(
        Dataset(spark, data_dir), "schedule", artifacts.SCHEDULE
    ).select(
        "league_id",
        "season",
        "season_id",
        "game_id",
        "team_id",
        "game_date",
        "matchup",
        "wl",
        "pts",
        "reb",
        "ast",
        "plus_minus",
    )


def ingest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pending games and return the published box scores."""
    return _ingest_and_read(
        Dataset(spark, data_dir), "games", artifacts.BOX_SCORES
    ).select(
        "season",
        "game_id",
        "team_id",
        "player_id",
        "player_name",
        "start_position",
        "min_played",
        "fgm",
        "fga",
        "reb",
        "ast",
        "pts",
        "plus_minus",
    )


def ingest_games_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pending games and return the published play-by-play."""
    return _ingest_and_read(Dataset(spark, data_dir), "games", artifacts.EVENTS).select(
        "season",
        "game_id",
        "eventnum",
        "eventmsgtype",
        "period_no",
        "pctimestring",
        "homedescription",
        "visitordescription",
        "score",
        "scoremargin",
        "player1_id",
        "player1_team_id",
        "player3_id",
    )


def ingest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the teams job and return the published team statistics."""
    return _ingest_and_read(Dataset(spark, data_dir), "teams", artifacts.TEAMS).select(
        "league_id",
        "season",
        "team_id",
        "team_name",
        "gp",
        "w",
        "l",
        "w_pct",
        "pts",
        "reb",
        "ast",
        "plus_minus",
    )


def ingest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the players job and return the player statistics from its first stage."""
    return _ingest_and_read(
        Dataset(spark, data_dir), "players", artifacts.PLAYERS
    ).select(
        "league_id",
        "season",
        "player_id",
        "player_name",
        "team_id",
        "age",
        "gp",
        "min_played",
        "pts",
        "reb",
        "ast",
        "fg_pct",
    )


def ingest_player_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the players job and return the speed and distance statistics from its second stage."""
    return _ingest_and_read(
        Dataset(spark, data_dir), "players", artifacts.PLAYER_TRACKING
    ).select(
        "league_id",
        "season",
        "player_id",
        "player_name",
        "team_id",
        "gp",
        "min_played",
        "dist_miles",
        "dist_miles_def",
        "avg_speed",
    )


def ingest_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lineups job and return the published five-man lineups."""
    return _ingest_and_read(
        Dataset(spark, data_dir), "lineups", artifacts.LINEUPS
    ).select(
        "league_id",
        "season",
        "group_set",
        "group_id",
        "team_id",
        "gp",
        "min_played",
        "pts",
        "plus_minus",
    )


def ingest_all_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all five domains and return the outcome per league season and domain."""
    dataset = Dataset(spark, data_dir)
    return ingest(dataset.payloads, _create_scratch_warehouse(dataset)).domain_report()


def ingest_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one full run's counter increments for rows written, failed games and run outcomes."""
    dataset = Dataset(spark, data_dir)
    increments = ingest(
        dataset.payloads, _create_scratch_warehouse(dataset)
    ).warehouse.metric_events.read()
    return aggregate_worker_counters(increments).select("metric", "label_text", "total")


def games_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the games job halfway, between a write and its manifest commit, and restart it.

    Returns one report entry per listed game. The restarted job skips games committed before the
    interruption, so their entries come from the batch that loaded them.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(dataset)
    committed_batch, interrupted_batch = IngestRun.start(
        dataset.payloads, warehouse, "games"
    ).steps(2)
    committed_batch.write()
    committed_batch.mark()
    interrupted_batch.write()
    initial_report = committed_batch.game_report().filter(F.col("outcome") != SKIPPED)
    restart_report = ingest(dataset.payloads, warehouse, "games").game_report()
    return initial_report.unionByName(
        restart_report.join(
            initial_report, ["league_id", "season", "game_id"], "left_anti"
        )
    )


def loaded_player_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four season tables into an empty warehouse and build the player dashboard."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return dashboard.refresh(Dataset(spark, data_dir).payloads, warehouse)


def csv_artifact_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the box scores to CSV and read them back."""
    exports = CsvArtifacts(spark, new_scratch_path(spark, "csv"))
    exports.write(Dataset(spark, data_dir).box_scores, artifacts.BOX_SCORES.name)
    return exports.read(artifacts.BOX_SCORES.name, schemas.BOX_SCORES).select(
        "season",
        "game_id",
        "team_id",
        "player_id",
        "player_name",
        "start_position",
        "dnp_comment",
        "min_played",
        "reb",
        "ast",
        "pts",
        "plus_minus",
    )
