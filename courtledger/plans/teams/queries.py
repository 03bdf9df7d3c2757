"""Regular-season team reports built from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.teams import leagues, ratings, seasons
from courtledger.plans.teams.games import regular_season
from courtledger.session import new_scratch_path
from courtledger.sources.dataset import Dataset
from courtledger.sources.table import publish


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record, averages and shooting percentages per season."""
    dataset = Dataset(spark, data_dir)
    return seasons.compute_season_stats(
        regular_season(dataset.team_games), dataset.teams
    )


def team_per_mode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season stats in all five scaling modes."""
    return seasons.compute_per_mode_stats(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def team_opponent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opponents' regular-season averages against each team."""
    return seasons.compute_opponent_stats(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def team_pace_adjusted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's regular-season averages adjusted to the season's average pace."""
    return seasons.compute_pace_adjusted_stats(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def team_stat_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record, scoring and shooting stats, ranked across all leagues."""
    return seasons.rank_season_stats(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's game log with game numbers and a running win-loss record."""
    return seasons.game_log(regular_season(Dataset(spark, data_dir).team_games))


def team_general_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team season splits by location, result, month, All-Star break and days of rest."""
    return seasons.compute_general_splits(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def team_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish season totals, game logs and location splits as one table partitioned by season."""
    combined_df = seasons.union_with_source(
        regular_season(Dataset(spark, data_dir).team_games)
    )
    return publish(
        combined_df, new_scratch_path(spark, "team-sources"), partition_by="season"
    )


def team_pace_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pace, offensive and defensive ratings relative to the season average."""
    return ratings.compute_pace_and_efficiency(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def team_four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shooting, free throw, turnover and rebound rates for each team and its opponents."""
    return ratings.compute_four_factors(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's strength of schedule."""
    return ratings.compute_schedule_strength(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's scoring margin adjusted for opponent strength."""
    return ratings.compute_opponent_adjusted_ratings(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def team_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a comparison of every pair of teams in each league."""
    dataset = Dataset(spark, data_dir)
    return leagues.compare_team_pairs(regular_season(dataset.team_games), dataset.teams)


def season_series_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season series record after each game."""
    return leagues.compute_series_standings(
        regular_season(Dataset(spark, data_dir).team_games)
    )


def standings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's conference standings as of each of its game days."""
    dataset = Dataset(spark, data_dir)
    return leagues.compute_daily_standings(
        regular_season(dataset.team_games), dataset.teams
    )
