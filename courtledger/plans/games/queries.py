"""Game reports built from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.filters import GameFilter, PlayerFilter
from courtledger.plans.games import box_scores, clutch, events, possessions, schedule
from courtledger.plans.scaling import PER_GAME
from courtledger.plans.teams.games import TEAM_GAME_KEY, regular_season
from courtledger.session import new_scratch_path
from courtledger.sources.dataset import Dataset
from courtledger.sources.table import publish

SAVED_SEARCHES = {
    "road_wins_vs_east": GameFilter(
        location="Road",
        outcome="W",
        vs_conference="East",
        date_from=date(2022, 11, 1),
        date_to=date(2026, 2, 28),
    ),
    "december_home_vs_canyon": GameFilter(
        location="Home", month=12, vs_division="Canyon"
    ),
    "losses_in_own_division": GameFilter(outcome="L", within_division=True),
}


def game_finder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-season games that match the saved searches."""
    data = Dataset(spark, data_dir)
    return schedule.find_games(
        regular_season(data.team_games), data.teams, SAVED_SEARCHES
    )


def player_game_finder(
    spark: SparkSession,
    data_dir: str,
    game_filter: GameFilter = GameFilter(outcome="W"),
    player_filter: PlayerFilter = PlayerFilter(starter=False),
    min_points: int = 15,
) -> DataFrame:
    """Find player games matching the filters; by default, 15+ points off the bench in a win."""
    data = Dataset(spark, data_dir)
    player_games = player_filter.restrict(data.box_scores, data.players)
    player_games = game_filter.restrict(player_games, data.team_games, data.teams)
    return schedule.find_player_games(
        player_games, data.team_games, {"pts": min_points}
    )


def home_away_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the schedule with one row per game, partitioned by season."""
    games = schedule.pivot_home_away(Dataset(spark, data_dir).team_games)
    return publish(games, new_scratch_path(spark, "schedule"), partition_by="season")


def daily_scoreboard(
    spark: SparkSession,
    data_dir: str,
    game_date: date = date(2025, 12, 26),
    day_offset: int = -1,
) -> DataFrame:
    """Return the scoreboard for ``game_date`` plus ``day_offset`` (by default, the previous day)."""
    data = Dataset(spark, data_dir)
    return schedule.build_scoreboard(data.team_games, data.teams, game_date, day_offset)


def game_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's winner, score and stat leaders."""
    data = Dataset(spark, data_dir)
    return schedule.summarize_games(data.team_games, data.box_scores)


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points by quarter for every game with play-by-play data."""
    return events.compute_line_scores(Dataset(spark, data_dir).play_by_play)


def play_by_play_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play-by-play for the fourth quarter and overtime periods."""
    data = Dataset(spark, data_dir)
    return events.build_event_timeline(
        data.play_by_play, data.team_games, start_period=4, end_period=10
    )


def box_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build box scores from the middle of the second quarter to the middle of the fourth."""
    return box_scores.build_from_events(
        Dataset(spark, data_dir).play_by_play,
        start_period=2,
        end_period=4,
        start_range=10_800,
        end_range=25_200,
    )


def player_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season totals by player, team and period for games with play-by-play data."""
    data = Dataset(spark, data_dir)
    return box_scores.aggregate_by_period(
        *map(regular_season, (data.play_by_play, data.box_scores))
    )


def player_misc_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's regular-season points by category, fouls drawn and blocked attempts."""
    return possessions.compute_misc_stats(
        regular_season(Dataset(spark, data_dir).play_by_play)
    )


def team_game_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's leaders in points, rebounds and assists for every game."""
    return schedule.get_game_leaders(Dataset(spark, data_dir).box_scores, TEAM_GAME_KEY)


def team_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' totals, pace and ratings for every box score."""
    return box_scores.compute_team_totals(Dataset(spark, data_dir).box_scores)


def advanced_box_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shooting efficiency, usage and rebound rates per player and game."""
    return box_scores.advanced(Dataset(spark, data_dir).box_scores)


def box_traditional_advanced_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish traditional and advanced box scores as one wide table, partitioned by season."""
    data = Dataset(spark, data_dir)
    merged = box_scores.merged(data.box_scores, data.payloads)
    return publish(merged, new_scratch_path(spark, "box-scores"), partition_by="season")


def player_clutch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season player stats for the last five minutes of games within five points."""
    return clutch.compute_player_stats(
        regular_season(Dataset(spark, data_dir).play_by_play)
    )


def player_clutch_filtered(
    spark: SparkSession,
    data_dir: str,
    game_filter: GameFilter = GameFilter(location="Road"),
    period: int | None = 4,
    per_mode: str = PER_GAME,
) -> DataFrame:
    """Return filtered clutch stats; by default, per game for the fourth quarter of road games."""
    data = Dataset(spark, data_dir)
    plays = game_filter.restrict(data.play_by_play, data.team_games, data.teams)
    team_games = game_filter.games(data.team_games, data.teams)
    return clutch.compute_player_stats(
        plays, club_games=team_games, period=period, per_mode=per_mode
    )


def clutch_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every shot taken late in a close game."""
    data = Dataset(spark, data_dir)
    return clutch.get_clutch_shots(data.play_by_play, data.box_scores)


def possession_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per possession for every game."""
    return possessions.summarize_possessions(Dataset(spark, data_dir).play_by_play)


def transition_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fast breaks each team allows after an opponent's steal or defensive rebound."""
    return possessions.compute_fast_breaks_allowed(
        Dataset(spark, data_dir).play_by_play
    )
