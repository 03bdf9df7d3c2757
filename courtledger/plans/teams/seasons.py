"""Team season aggregates, game logs and splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import per_row, total
from courtledger.functions.basketball import (
    PERCENTAGES,
    PLAYERS_ON_COURT,
    POSSESSION_STATS,
    location,
    is_loss,
    percentage,
    possessions_x100,
    win_loss_aggregates,
    season_segment,
    win_pct,
    won,
)
from courtledger.operators.ranking import with_ranks
from courtledger.operators.rows import join_summary, union_by_name
from courtledger.operators.running import (
    previous_non_null,
    running_count,
    with_running_aggregates,
)
from courtledger.plans.scaling import PER_MODES, SCALED_STATS, scale_to_modes
from courtledger.plans.teams.games import (
    GAME_ORDER,
    TEAM_SEASON_KEY,
    paired_lines,
    team_lines,
    with_team_names,
)
from courtledger.session import checkpoint

AVERAGED_STATS = ("pts", "reb", "ast", "stl", "blk", "tov", "plus_minus")
SHOOTING_STATS = tuple(name for pair in PERCENTAGES.values() for name in pair)
FULL_REST_DAYS = 3


def _compute_season_averages(team_games: DataFrame) -> DataFrame:
    return (
        team_lines(team_games, "season", "wl", *AVERAGED_STATS, *SHOOTING_STATS)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *win_loss_aggregates(),
            *map(per_row, AVERAGED_STATS),
            *map(percentage, PERCENTAGES),
        )
        .select(
            *TEAM_SEASON_KEY, "gp", "w", "l", win_pct(), *AVERAGED_STATS, *PERCENTAGES
        )
    )


def compute_season_stats(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's record, per-game averages and shooting percentages by season."""
    return with_team_names(_compute_season_averages(team_games), teams)


def compute_opponent_stats(team_games: DataFrame) -> DataFrame:
    """Compute opponent averages and shooting percentages over games with rows for both teams."""
    stats = list(dict.fromkeys([*AVERAGED_STATS, *SHOOTING_STATS]))
    return (
        paired_lines(team_games, "season", *stats)
        .select(*TEAM_SEASON_KEY, *(f"opponent.{stat}" for stat in stats))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("gp"),
            *map(per_row, AVERAGED_STATS),
            *map(percentage, PERCENTAGES),
        )
    )


def compute_pace_adjusted_stats(
    team_games: DataFrame, stats: Sequence[str] = SCALED_STATS
) -> DataFrame:
    """Adjust each team's averages to the season's mean possessions per game.

    Games with a null in any required column are excluded. Teams without possessions get nulls.
    """
    required_cols = list(dict.fromkeys([*stats, *POSSESSION_STATS]))
    season_totals = (
        team_lines(team_games.dropna(subset=required_cols), "season", *required_cols)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("gp"),
            *(F.sum(name).alias(name) for name in required_cols),
        )
    )
    mean_pace = season_totals.groupBy("season").agg(
        (F.sum(possessions_x100()) / F.sum("gp")).alias("usual")
    )
    scale_factor = F.when(possessions_x100() > 0, F.col("usual") / possessions_x100())
    adjusted_stats = ((F.col(stat) * scale_factor).alias(stat) for stat in stats)
    return join_summary(season_totals, mean_pace, ["season"]).select(
        *TEAM_SEASON_KEY, "gp", *adjusted_stats
    )


def rank_season_stats(
    team_games: DataFrame,
    measures: Sequence[str] = ("w_pct", "pts", "plus_minus", "fg_pct"),
) -> DataFrame:
    """Rank all teams within each season on each of the ``measures``."""
    season_stats = checkpoint(
        _compute_season_averages(team_games).select(*TEAM_SEASON_KEY, "gp", *measures)
    )
    return with_ranks(season_stats, ["season"], ["team_id"], measures)


def compute_per_mode_stats(
    team_games: DataFrame,
    modes: Sequence[str] = PER_MODES,
    stats: Sequence[str] = SCALED_STATS,
) -> DataFrame:
    """Scale season totals to each of the ``modes``, using game minutes, not player minutes."""
    required_cols = list(dict.fromkeys(["min_played", *stats, *POSSESSION_STATS]))
    season_totals = (
        team_lines(team_games, "season", *required_cols)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("gp"),
            *(total(name).alias(name) for name in required_cols),
        )
        .withColumn("min_played", F.col("min_played") / PLAYERS_ON_COURT)
        .withColumn("possessions", possessions_x100() / 100)
    )
    return scale_to_modes(season_totals, TEAM_SEASON_KEY, stats, modes)


def game_log(team_games: DataFrame) -> DataFrame:
    """Return each team's games, numbered within the season, with a running win-loss record."""
    game_cols = ("game_date", "matchup", "wl", "pts")
    games = team_games.select(*TEAM_SEASON_KEY, "game_id", *game_cols)
    running_aggs = {
        "game_no": running_count(),
        "w": running_count(won()),
        "l": running_count(is_loss()),
    }
    return with_running_aggregates(
        games, TEAM_SEASON_KEY, GAME_ORDER, running_aggs
    ).select(
        "team_id",
        "game_id",
        "season",
        F.col("game_no").cast("int"),
        *game_cols,
        "w",
        "l",
        win_pct(),
    )


def compute_general_splits(team_games: DataFrame) -> DataFrame:
    """Aggregate team seasons overall and by location, result, month, All-Star break and rest."""
    running_aggs = {"previous_date": previous_non_null(F.col("game_date"))}
    games = with_running_aggregates(
        team_games, TEAM_SEASON_KEY, GAME_ORDER, running_aggs
    )
    rest_days = F.datediff("game_date", "previous_date") - 1
    short_rest = F.when(
        rest_days < FULL_REST_DAYS, F.greatest(rest_days, F.lit(0)).cast("string")
    )
    splits = {
        "Overall": F.lit("Overall"),
        "Location": location(),
        "WinsLosses": F.when(won(), "Win").when(is_loss(), "Loss"),
        "Month": F.substring_index(F.col("game_date").cast("string"), "-", 2),
        "PrePostAllStar": season_segment(),
        "DaysRest": short_rest.otherwise(f"{FULL_REST_DAYS}+"),
    }
    split_map = F.map_from_arrays(F.lit(list(splits)), F.array(*splits.values()))
    return (
        games.select("*", F.explode(split_map).alias("group_set", "group_value"))
        .filter(F.col("group_value").isNotNull())
        .groupBy(*TEAM_SEASON_KEY, "group_set", "group_value")
        .agg(
            *win_loss_aggregates(),
            per_row("pts"),
            per_row("plus_minus"),
            percentage("fg_pct"),
        )
    )


def union_with_source(team_games: DataFrame) -> DataFrame:
    """Union game logs, season totals and location splits, tagging each row with its ``source``."""
    games = team_lines(team_games, "season", "game_date", "matchup", "wl", "pts")
    metrics = [
        F.count("*").alias("gp"),
        F.count_if(won()).alias("w"),
        total("pts").alias("pts"),
    ]
    location_splits = (
        games.groupBy(*TEAM_SEASON_KEY, location().alias("split_value"))
        .agg(*metrics)
        .withColumn("split_type", F.lit("Location"))
    )
    sources = {
        "game_log": games,
        "season_aggregate": games.groupBy(*TEAM_SEASON_KEY).agg(*metrics),
        "general_split": location_splits.filter(F.col("split_value").isNotNull()),
    }
    tagged_dfs = (
        df.withColumn("source", F.lit(source)) for source, df in sources.items()
    )
    return union_by_name(tagged_dfs).select(
        "source",
        *TEAM_SEASON_KEY,
        "game_id",
        "game_date",
        "wl",
        "split_type",
        "split_value",
        "gp",
        "w",
        "pts",
    )
