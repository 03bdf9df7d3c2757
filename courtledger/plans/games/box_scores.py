"""Derived box scores: partial-game, team-level, advanced and merged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import total, sum_if
from courtledger.functions.basketball import (
    PERCENTAGES,
    effective_fg_pct,
    pace,
    percentage,
    plays_x100,
    possessions_x100,
    true_shooting_pct,
)
from courtledger.operators.cells import columns_from_schema, explode_primary_rows
from courtledger.operators.envelope import usable
from courtledger.operators.rows import first_row
from courtledger.plans.games.events import get_game_events
from courtledger.plans.payloads.pulls import (
    ADVANCED_BOX_SCORE,
    ARRIVAL_ORDER,
    get_current_responses,
)
from courtledger.plans.players.lines import (
    PLAYER_GAME_KEY,
    with_team_and_game_totals,
    minutes,
    deduplicate_played_rows,
)
from courtledger.plans.teams.games import TEAM_GAME_KEY
from courtledger.sources.schemas import COUNTED_STATS

_CREDITED_STATS = (
    "fgm",
    "fga",
    "fg3m",
    "ftm",
    "fta",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
)
_PLAYER_ID_COLUMNS = ("player1_id", "player2_id", "player3_id")
_PROVIDER_RATINGS = ("off_rating", "def_rating", "pie")


def _stat_conditions(role: Column) -> dict[str, Column]:
    """Map each stat to the condition that credits it to the event's player at ``role`` (0 to 2)."""
    conditions = {
        stat: (role == 0) & condition
        for stat, condition in event.box_score_counts().items()
    }
    return conditions | {
        "ast": (role == 1) & event.is_event_type(event.MADE_SHOT),
        "stl": (role == 1) & event.is_event_type(event.TURNOVER),
        "blk": (role == 2) & event.is_event_type(event.MISSED_SHOT),
    }


def _aggregate_player_stats(
    events_df: DataFrame, group_cols: list[Column | str]
) -> DataFrame:
    """Aggregate events into box score stats per group and player."""
    conditions = _stat_conditions(F.col("role"))
    return (
        events_df.select(
            "*", F.posexplode(F.array(*_PLAYER_ID_COLUMNS)).alias("role", "player_id")
        )
        .filter(F.col("player_id").isNotNull())
        .groupBy(*group_cols, "player_id")
        .agg(
            *(F.count_if(conditions[stat]).alias(stat) for stat in _CREDITED_STATS),
            sum_if(F.col("role") == 0, "points").alias("pts"),
        )
        .filter(F.greatest(*_CREDITED_STATS) > 0)
    )


def _select_events(
    play_by_play: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    event_cols = ["eventmsgtype", event.points(), *_PLAYER_ID_COLUMNS, *columns]
    return get_game_events(play_by_play, event_cols, where=condition)


def build_from_events(
    play_by_play: DataFrame,
    start_period: int = 0,
    end_period: int = 10,
    start_range: int = 0,
    end_range: int | None = None,
) -> DataFrame:
    """Player box scores rebuilt from the events of some periods and a range of game time.

    The range is in tenths of a second since the tip-off and includes both ends.
    """
    elapsed_tenths = event.elapsed(event.clock()) * 10
    in_range = elapsed_tenths >= start_range
    if end_range is not None:
        in_range &= elapsed_tenths <= end_range
    condition = F.col("period_no").between(start_period, end_period) & in_range
    return _aggregate_player_stats(_select_events(play_by_play, condition), ["game_id"])


def aggregate_by_period(play_by_play: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Aggregate box score stats by season, period, player and team.

    The player's team comes from the event. Blocks have no team ID, so it falls back to the game's
    box score, and is null if the player is missing there too.
    """
    team_id_cols = ("player1_team_id", "player2_team_id")
    events_df = _select_events(
        play_by_play, F.col("period_no") >= 1, "season", "period_no", *team_id_cols
    )
    event_team_id = F.get(F.array(*team_id_cols), F.col("role")).alias("named")
    return (
        _aggregate_player_stats(
            events_df, ["game_id", "season", "period_no", event_team_id]
        )
        .join(
            box_scores.select(*PLAYER_GAME_KEY, "team_id").distinct(),
            PLAYER_GAME_KEY,
            "left",
        )
        .withColumn("team_id", F.coalesce("named", "team_id"))
        .groupBy("season", "period_no", "player_id", "team_id")
        .agg(*(F.sum(stat).alias(stat) for stat in (*_CREDITED_STATS, "pts")))
    )


def compute_team_totals(box_scores: DataFrame) -> DataFrame:
    """Aggregate player box scores into team totals, pace and ratings per game.

    Ratings are points per 100 of the team's possessions. Defensive rating is null unless the
    box score has exactly two teams.
    """
    game_window = Window.partitionBy("game_id")
    opponent_pts = F.when(
        F.count("*").over(game_window) == 2,
        F.sum("pts").over(game_window) - F.col("pts"),
    )
    possessions = F.when(possessions_x100() > 0, possessions_x100() / 100)
    return (
        deduplicate_played_rows(box_scores, *COUNTED_STATS, by=["game_id"])
        .groupBy(*TEAM_GAME_KEY)
        .agg(
            minutes(),
            *(total(stat).alias(stat) for stat in COUNTED_STATS),
            *map(percentage, PERCENTAGES),
        )
        .withColumns(
            {
                "efg_pct": effective_fg_pct(),
                "ts_pct": true_shooting_pct(),
                "pace": pace(possessions, F.col("min_played")),
                "off_rating": 100 * F.col("pts") / possessions,
                "def_rating": 100 * opponent_pts / possessions,
            }
        )
    )


def advanced(box_scores: DataFrame) -> DataFrame:
    """Compute each player's shooting efficiency and on-court usage and rebound rates per game."""
    stats = ["pts", "fgm", "fga", "fg3m", "fta", "reb", "ast", "tov"]
    floor_share = F.col("floor_share")
    return with_team_and_game_totals(
        box_scores, stats, {"team_plays": plays_x100()}, {"game_reb": F.col("reb")}
    ).select(
        *PLAYER_GAME_KEY,
        "team_id",
        effective_fg_pct().alias("efg_pct"),
        true_shooting_pct().alias("ts_pct"),
        F.try_divide("ast", "tov").alias("ast_tov"),
        F.try_divide(plays_x100(), floor_share * F.col("team_plays")).alias("usg_pct"),
        F.try_divide("reb", floor_share * F.col("game_reb")).alias("reb_pct"),
    )


def parse_advanced_box_scores(payloads: DataFrame) -> DataFrame:
    """Parse provider advanced stats, keeping the latest response's first row per game and player."""
    ratings_ddl = ", ".join(f"{name} double" for name in _PROVIDER_RATINGS)
    parsed_df = explode_primary_rows(
        usable(get_current_responses(payloads, ADVANCED_BOX_SCORE)),
        [F.col("subject").alias("game_id"), "season", *ARRIVAL_ORDER, "row_pos"],
        columns_from_schema(f"player_id bigint, team_id bigint, {ratings_ddl}"),
    )
    order_cols = [*map(F.desc, ARRIVAL_ORDER), "row_pos"]
    return first_row(
        parsed_df.filter(F.col("player_id").isNotNull()), PLAYER_GAME_KEY, order_cols
    )


def merged(box_scores: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join published box scores with ingested advanced stats into one row per game and player."""
    traditional_stats = ("min_played", "pts", "reb", "ast")
    season_team = F.struct("season", "team_id")
    traditional_df = box_scores.select(
        *PLAYER_GAME_KEY, season_team.alias("traditional"), *traditional_stats
    ).distinct()
    advanced_df = parse_advanced_box_scores(payloads).select(
        *PLAYER_GAME_KEY, season_team.alias("advanced"), *_PROVIDER_RATINGS
    )
    resolved_season_team = F.coalesce("traditional", "advanced")
    found_in = (
        F.when(F.col("advanced").isNull(), "traditional")
        .when(F.col("traditional").isNull(), "advanced")
        .otherwise("both")
    )
    return traditional_df.join(advanced_df, PLAYER_GAME_KEY, "full").select(
        *PLAYER_GAME_KEY,
        resolved_season_team["season"].alias("season"),
        resolved_season_team["team_id"].alias("team_id"),
        found_in.alias("found_in"),
        *traditional_stats,
        *_PROVIDER_RATINGS,
    )
