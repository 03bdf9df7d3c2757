"""Report queries on players, read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.filters import (
    PlayerBioFilter,
    GameFilter,
    PlayerFilter,
    filter_by_playoff_round,
)
from courtledger.plans.players import efficiency, game_logs, seasons, tracking
from courtledger.plans.teams.games import regular_season
from courtledger.sources.dataset import Dataset


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players' regular-season records, averages, percentages and double/triple-doubles."""
    data = Dataset(spark, data_dir)
    return seasons.compute_season_stats(
        regular_season(data.box_scores), data.team_games
    )


def player_filtered_stats(
    spark: SparkSession,
    data_dir: str,
    game_filter: GameFilter = GameFilter(
        location="Road", vs_conference="East", last_n_games=3
    ),
    player_filter: PlayerFilter = PlayerFilter(position="G"),
) -> DataFrame:
    """Return season stats filtered by game and player.

    Defaults to guards in their teams' last three road games against the East.
    """
    data = Dataset(spark, data_dir)
    box_scores = game_filter.restrict(data.box_scores, data.team_games, data.teams)
    return seasons.compute_season_stats(
        player_filter.restrict(box_scores, data.players), data.team_games
    )


def player_background_stats(
    spark: SparkSession,
    data_dir: str,
    bio_filter: PlayerBioFilter = PlayerBioFilter(
        height_inches=(80, 99), experience=(0, 3)
    ),
) -> DataFrame:
    """Return regular-season stats filtered by player bio.

    Defaults to players 80 to 99 inches tall in their first four seasons.
    """
    data = Dataset(spark, data_dir)
    box_scores = bio_filter.restrict(regular_season(data.box_scores), data.player_bios)
    return seasons.compute_season_stats(box_scores, data.team_games)


def player_playoff_stats(
    spark: SparkSession, data_dir: str, playoff_round: int = 1
) -> DataFrame:
    """Return season stats for one playoff round, by default the first."""
    data = Dataset(spark, data_dir)
    box_scores = filter_by_playoff_round(
        data.box_scores, data.playoff_games, playoff_round
    )
    return seasons.compute_season_stats(box_scores, data.team_games)


def player_advanced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's regular-season efficiency, usage and scoring breakdown."""
    return efficiency.compute_advanced_stats(
        regular_season(Dataset(spark, data_dir).box_scores)
    )


def player_position_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's regular-season stats with their position's average."""
    data = Dataset(spark, data_dir)
    return efficiency.compare_to_position(regular_season(data.box_scores), data.players)


def player_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's regular-season availability rate and longest absence."""
    data = Dataset(spark, data_dir)
    return game_logs.availability(regular_season(data.box_scores), data.team_games)


def player_per_mode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's regular-season stats in all five per-mode variants."""
    return seasons.compute_per_mode_stats(
        regular_season(Dataset(spark, data_dir).box_scores)
    )


def player_stat_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's regular-season averages, ranked across all leagues."""
    return seasons.rank_season_stats(
        regular_season(Dataset(spark, data_dir).box_scores)
    )


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season and career totals by season type."""
    return seasons.compute_career_totals(Dataset(spark, data_dir).box_scores)


def career_per_mode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season and career stats per game and per 36 minutes."""
    return seasons.compute_career_per_mode_stats(Dataset(spark, data_dir).box_scores)


def career_benchmarks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate regular-season scoring percentiles by position and age."""
    data = Dataset(spark, data_dir)
    return seasons.estimate_scoring_percentiles(
        regular_season(data.box_scores), data.players
    )


def player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's regular-season games, numbered in date order."""
    data = Dataset(spark, data_dir)
    box_scores = regular_season(data.box_scores)
    return game_logs.game_log(box_scores, data.team_games, data.teams, data.players)


def player_last_n_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's averages over their last five games of a regular season."""
    data = Dataset(spark, data_dir)
    return game_logs.compute_recent_form(
        regular_season(data.box_scores), data.team_games
    )


def player_tracking_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a wide table of all tracking measure types, with one row per rostered player."""
    data = Dataset(spark, data_dir)
    return tracking.build_wide_table(data.players, data.player_tracking)


def tracking_per_mode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's distances, touches and passes per game and per 36 minutes."""
    return tracking.scaled_table(Dataset(spark, data_dir).player_tracking)


def team_tracking_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player speed and distance by team."""
    data = Dataset(spark, data_dir)
    return tracking.aggregate_by_team(data.player_tracking, data.teams)


def tracking_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's average speed with the previous season."""
    return tracking.compare_speed_year_over_year(
        Dataset(spark, data_dir).player_tracking
    )


def tracking_defense_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between defensive distance covered and defensive rating."""
    data = Dataset(spark, data_dir)
    return tracking.compute_defense_correlation(data.players, data.player_tracking)


def touch_profile_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the touch-to-pass ratio and top elbow scorer for each position."""
    data = Dataset(spark, data_dir)
    return tracking.compute_touch_profile(data.players, data.player_tracking)
