"""Checks that every scheduled game was published and that its stats reconcile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import total, sum_if
from courtledger.functions.basketball import is_starter
from courtledger.functions.text import pad_game_id
from courtledger.operators.rows import flag_matches
from courtledger.plans.games.events import get_game_events
from courtledger.plans.manifest.backlog import LEAGUE_GAME_KEY, get_completed_games
from courtledger.plans.payloads.pulls import LEAGUE_SEASON_KEY
from courtledger.plans.teams.games import TEAM_GAME_KEY, team_lines

RECONCILED_STATS = ("pts", "reb", "ast")


def audit_publish_completeness(
    team_games: DataFrame,
    box_scores: DataFrame,
    play_by_play: DataFrame,
    checkpoint_markers: DataFrame,
) -> DataFrame:
    """Check per league season that published and unmarked games sum to the scheduled count."""
    games_df = team_games.select(*LEAGUE_SEASON_KEY, "game_id").distinct()
    games_df = flag_matches(
        games_df, box_scores.select(pad_game_id()), ["game_id"], "has_rows"
    )
    games_df = flag_matches(
        games_df, play_by_play.select(pad_game_id()), ["game_id"], "has_events"
    )
    games_df = flag_matches(
        games_df, get_completed_games(checkpoint_markers), LEAGUE_GAME_KEY, "is_marked"
    )
    has_rows = F.col("has_rows")
    is_marked = F.col("is_marked")
    return (
        games_df.groupBy(*LEAGUE_SEASON_KEY)
        .agg(
            F.count("*").alias("scheduled"),
            F.count_if(has_rows).alias("published"),
            F.count_if("has_events").alias("with_events"),
            F.count_if(~is_marked).alias("unmarked"),
            F.count_if(is_marked & ~has_rows).alias("marked_without_rows"),
            F.count_if(has_rows & ~is_marked).alias("rows_without_mark"),
        )
        .withColumn(
            "balanced", F.col("published") + F.col("unmarked") == F.col("scheduled")
        )
    )


def reconcile_box_scores(
    box_scores: DataFrame, team_games: DataFrame, play_by_play: DataFrame
) -> DataFrame:
    """Reconcile summed player stats with the schedule and play-by-play, per game and team."""
    box_totals_df = (
        box_scores.select(
            *TEAM_GAME_KEY,
            "player_id",
            is_starter().alias("started"),
            *RECONCILED_STATS,
        )
        .distinct()
        .groupBy(*TEAM_GAME_KEY)
        .agg(
            F.count("*").alias("players"),
            *(total(stat).alias(f"box_{stat}") for stat in RECONCILED_STATS),
            sum_if(~F.col("started"), "pts").alias("bench_pts"),
        )
    )
    event_totals_df = (
        get_game_events(
            play_by_play, [event.team(), event.points()], where=event.team().isNotNull()
        )
        .groupBy(*TEAM_GAME_KEY)
        .agg(F.sum("points").alias("event_pts"))
    )
    box_sums = F.array(*(f"box_{stat}" for stat in RECONCILED_STATS))
    status = (
        F.when(F.col("players") == 0, "no_box")
        .when(F.col("scheduled").isNull(), "no_schedule")
        .when(F.col("scheduled").cast("array<bigint>") != box_sums, "schedule_differs")
        .when(F.col("event_pts") != F.col("box_pts"), "events_differ")
        .otherwise("ok")
    )
    return (
        box_totals_df.join(
            team_lines(team_games, F.array(*RECONCILED_STATS).alias("scheduled")),
            TEAM_GAME_KEY,
            "full",
        )
        .join(event_totals_df, TEAM_GAME_KEY, "left")
        .fillna({"players": 0})
        .select(
            *box_totals_df.columns,
            F.get("scheduled", RECONCILED_STATS.index("pts")).alias("schedule_pts"),
            "event_pts",
            status.alias("verdict"),
        )
    )
