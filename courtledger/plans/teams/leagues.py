"""League standings and head-to-head team comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import per_row
from courtledger.functions.basketball import is_loss, win_loss_aggregates, win_pct, won
from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.rows import union_by_name
from courtledger.operators.running import running_count, with_running_aggregates
from courtledger.operators.salting import SALT, salt_for_join
from courtledger.plans.teams.games import (
    GAME_ORDER,
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    paired_lines,
    team_lines,
)
from courtledger.session import checkpoint

_COMPARISON_STATS = ("pts", "reb", "w_pct")
_TEAMS_PER_TASK = 100


def compute_daily_standings(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute conference standings as of each game day in the league.

    A team's record includes its games regardless of the hosting league. Results are pre-aggregated
    by day, so each running-total window is bounded by the number of days in a season.
    """
    salted_teams, game_days = salt_for_join(
        teams.select("league_id", "team_id", "conference").dropna(),
        team_games.select("league_id", "season", "game_date").distinct(),
        ["league_id"],
        "team_id",
        _TEAMS_PER_TASK,
    )
    team_date_spine = salted_teams.join(game_days, ["league_id", SALT])
    daily_results = (
        team_lines(team_games, "season", "game_date", "wl")
        .groupBy(*TEAM_SEASON_KEY, "game_date")
        .agg(*win_loss_aggregates())
    )
    running_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("game_date")
    records = (
        union_by_name([team_date_spine, daily_results])
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(running_window))
                for name in ("w", "l")
            }
        )
        .filter(F.col("conference").isNotNull())
        .withColumn("w_pct", F.zeroifnull(win_pct()))
    )
    conference_window = Window.partitionBy(
        "league_id", "season", "game_date", "conference"
    )
    win_loss_diff = F.col("w") - F.col("l")
    return records.select(
        "league_id",
        "season",
        F.col("game_date").alias("standings_date"),
        "team_id",
        "conference",
        "w",
        "l",
        "w_pct",
        F.rank()
        .over(conference_window.orderBy(F.desc("w_pct")))
        .alias("conference_rank"),
        ((F.max(win_loss_diff).over(conference_window) - win_loss_diff) / 2).alias(
            "games_back"
        ),
    )


def compute_series_standings(team_games: DataFrame) -> DataFrame:
    """Compute each team's running season series record against its opponent after each game."""
    matchups = paired_lines(team_games, "season", "game_date", "wl").select(
        *TEAM_GAME_KEY,
        "season",
        "game_date",
        F.col("opponent.team_id").alias("opponent_id"),
        "wl",
    )
    running_aggs = {
        "meeting_no": running_count(),
        "w": running_count(won()),
        "l": running_count(is_loss()),
    }
    hot_groups = HotGroups.among(team_games, TEAM_SEASON_KEY)
    win_loss_diff = F.col("w") - F.col("l")
    leader = F.when(win_loss_diff > 0, F.col("team_id")).when(
        win_loss_diff < 0, F.col("opponent_id")
    )
    series = with_running_aggregates(
        matchups,
        [*TEAM_SEASON_KEY, "opponent_id"],
        GAME_ORDER,
        running_aggs,
        hot=hot_groups,
    )
    return series.withColumn("leader_id", leader).drop("wl")


def summarize_season_series(team_games: DataFrame) -> DataFrame:
    """Count head-to-head games and wins per season and team pair; ``team_a`` has the lower ID."""
    return (
        paired_lines(team_games, "season", won().alias("won"))
        .filter(F.col("team_id") < F.col("opponent.team_id"))
        .filter(F.col("season") == F.col("opponent.season"))
        .groupBy(
            "season",
            F.col("team_id").alias("team_a"),
            F.col("opponent.team_id").alias("team_b"),
        )
        .agg(
            F.count("*").alias("meetings"),
            F.count_if("won").alias("wins_a"),
            F.count_if("opponent.won").alias("wins_b"),
        )
    )


def compare_team_pairs(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compare every pair of teams in a league, including their season series.

    The output is inherently pairwise. The self-join runs on one row per team and season, and is
    salted to spread large leagues over several tasks.
    """
    league_key = ["season", "league_id"]
    team_stats = checkpoint(
        team_lines(team_games, "season", "wl", "pts", "reb")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*win_loss_aggregates(), per_row("pts"), per_row("reb"))
        .join(teams.select("team_id", "league_id"), "team_id")
        .select(*league_key, F.col("team_id").alias("team"), "pts", "reb", win_pct())
    )
    left, right = (
        df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("team", *_COMPARISON_STATS)}
        )
        for df, suffix in zip(
            salt_for_join(team_stats, team_stats, league_key, "team", _TEAMS_PER_TASK),
            "ab",
        )
    )
    pair_key = ["season", "team_a", "team_b"]
    return (
        left.join(right, [*league_key, SALT])
        .filter(F.col("team_a") < F.col("team_b"))
        .join(summarize_season_series(team_games), pair_key, "left")
        .select(
            *pair_key,
            "league_id",
            *(f"{name}_{suffix}" for name in _COMPARISON_STATS for suffix in "ab"),
            *(
                F.zeroifnull(name).alias(name)
                for name in ("meetings", "wins_a", "wins_b")
            ),
        )
    )
