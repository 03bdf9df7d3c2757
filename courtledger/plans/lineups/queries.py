"""Lineup reports built from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.filters import GameFilter, SituationFilter
from courtledger.plans.games.clutch import BEHIND_OR_TIED, Clutch
from courtledger.plans.lineups import from_events, on_court, rotations, units
from courtledger.plans.teams.games import regular_season
from courtledger.sources.dataset import Dataset

SAVED_SITUATIONS = {
    "second_half_vs_east": SituationFilter(
        GameFilter(vs_conference="East"), game_segment="Second Half"
    ),
    "road_clutch_behind": SituationFilter(
        GameFilter(location="Road"), clutch=Clutch(), standing=BEHIND_OR_TIED
    ),
}


def lineup_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each lineup ID into one row per player."""
    data = Dataset(spark, data_dir)
    return units.members(data.lineups, data.players)


def lineup_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lineup stats for combinations of two to five players."""
    return units.groups(Dataset(spark, data_dir).lineups)


def top_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three five-man lineups per team and season."""
    return units.get_top_lineups(Dataset(spark, data_dir).lineups)


def lineup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offensive, defensive and net rating of each five-man lineup."""
    return units.compute_ratings(Dataset(spark, data_dir).lineups)


def lineup_per_mode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each five-man lineup's season stats in all five ``per_mode`` scalings."""
    return units.scale_lineup_stats(Dataset(spark, data_dir).lineups)


def lineup_stats_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-game lineup stats for each filter in ``SAVED_SITUATIONS``."""
    data = Dataset(spark, data_dir)
    tables = (data.play_by_play, data.box_scores, data.team_games, data.teams)
    return from_events.compute_lineup_stats(*tables, SAVED_SITUATIONS)


def on_court_advanced_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advanced box score ratings and percentages per player and game for quarters 2 to 4."""
    data = Dataset(spark, data_dir)
    tables = (data.play_by_play, data.box_scores)
    return from_events.compute_advanced_box_scores(
        *tables, start_period=2, end_period=4
    )


def player_on_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team performance with each player on and off the court."""
    return units.compute_on_off_splits(Dataset(spark, data_dir).lineups)


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's impact, controlling for teammates."""
    return units.compute_adjusted_plus_minus(Dataset(spark, data_dir).lineups)


def on_court_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's on-court lineup at every event."""
    data = Dataset(spark, data_dir)
    return on_court.get_lineups_at_events(
        data.play_by_play, data.box_scores, data.lineups
    )


def lineup_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playing time and points per game and five-man lineup."""
    data = Dataset(spark, data_dir)
    return on_court.plus_minus(data.play_by_play, data.box_scores)


def clutch_on_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season clutch scoring with each player on and off the court."""
    data = Dataset(spark, data_dir)
    return on_court.compute_clutch_splits(
        *map(regular_season, (data.play_by_play, data.box_scores))
    )


def rotation_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season lineups that beat expectations by location, period and clutch split."""
    data = Dataset(spark, data_dir)
    tables = map(regular_season, (data.play_by_play, data.box_scores, data.team_games))
    return rotations.find_outperforming_lineups(
        rotations.compute_lineup_splits(*tables), data.lineups
    )
