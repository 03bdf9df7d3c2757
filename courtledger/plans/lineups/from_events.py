"""Statistics aggregated from on-court events, which cannot be derived from published totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import sum_if
from courtledger.functions.basketball import is_starter, location, possessions_x100
from courtledger.operators.rows import join_summary, union_by_name
from courtledger.operators.running import RunningAggregate, previous_non_null
from courtledger.plans.filters import SituationFilter
from courtledger.plans.games.events import margin_before
from courtledger.plans.lineups.on_court import (
    TEAM_GAME_PLAYER_KEY,
    SEGMENT_KEY,
    OnCourtData,
)
from courtledger.plans.scaling import PER_GAME, scale_to_mode
from courtledger.plans.teams.games import TEAM_GAME_KEY, TEAM_SEASON_KEY
from courtledger.session import checkpoint_as_table

_LINEUP_STATS = ("plus_minus", "pts", "fgm", "fga", "fta", "reb", "ast", "tov")


def _last_shot_step() -> dict[str, RunningAggregate]:
    """Return the ``last_shot`` running aggregate: the team of the previous shot or free throw."""
    is_attempt = event.is_event_type(*event.SHOTS, event.FREE_THROW)
    return {"last_shot": previous_non_null(F.when(is_attempt, F.struct("scorer")))}


def _stat_conditions() -> dict[str, Column]:
    """Map each team stat to its event predicate. Unlike ``oreb``/``dreb``, ``reb`` needs a player."""
    is_rebound = event.is_event_type(event.REBOUND)
    is_made = event.is_event_type(event.MADE_SHOT)
    is_offensive = F.col("last_shot.scorer").eqNullSafe(F.col("scorer"))
    return {
        stat: event.box_score_counts()[stat] for stat in ("fgm", "fga", "fta", "tov")
    } | {
        "reb": is_rebound & F.col("player1_id").isNotNull(),
        "oreb": is_rebound & is_offensive,
        "dreb": is_rebound & ~is_offensive,
        "ast": is_made & F.col("player2_id").isNotNull(),
    }


def _aggregate_segment_stats(
    events: DataFrame, *group_by: Column | str, timed: bool = True
) -> DataFrame:
    return events.groupBy(*SEGMENT_KEY, "scorer", *group_by).agg(
        *([F.sum("seconds").alias("seconds")] if timed else []),
        F.sum("points").alias("pts"),
        *(
            F.count_if(condition).alias(stat)
            for stat, condition in _stat_conditions().items()
        ),
    )


def _extract_player_credits(plays: DataFrame) -> DataFrame:
    """Return field goal and rebound flags for plays with an ``actor`` or assisting ``helper``."""
    player_columns = (
        F.col("player1_id").alias("actor"),
        F.col("player2_id").alias("helper"),
    )
    conditions = _stat_conditions()
    stat_flags = (
        conditions[stat].cast("int").alias(stat) for stat in ("fgm", "oreb", "dreb")
    )
    player_credits = plays.select(*SEGMENT_KEY, "scorer", *player_columns, *stat_flags)
    return player_credits.dropna(how="all", subset=["actor", "helper"])


def compute_lineup_stats(
    play_by_play: DataFrame,
    box_scores: DataFrame,
    team_games: DataFrame,
    teams: DataFrame,
    situations: Mapping[str, SituationFilter],
    per_mode: str = PER_GAME,
) -> DataFrame:
    """Compute season stats per five-man lineup and named situation, scaled by ``per_mode``.

    Lineups are reconstructed from full games, once for all situations, before events are filtered.
    Minutes are averaged in ``PER_GAME`` mode and reported as totals in every other mode.
    """
    matches_any_situation = F.exists(
        F.array(*(s.games.on_ids() for s in situations.values())), lambda x: x
    )
    columns = ("season", "player1_id", "player2_id", event.margin())
    running_aggs = margin_before() | _last_shot_step()
    on_court = OnCourtData.of(
        play_by_play.filter(matches_any_situation), box_scores, *columns, **running_aggs
    )
    lineups = checkpoint_as_table(on_court.fives())
    is_own_team = F.col("scorer") == F.col("team_id")

    def compute_situation_stats(name: str, situation: SituationFilter) -> DataFrame:
        games = situation.games.games(team_games, teams, location().alias("location"))
        home_lead = F.signum("margin_before").alias("home_lead")
        return (
            _aggregate_segment_stats(
                on_court.events.filter(situation.holds_event()), "season", home_lead
            )
            .join(lineups.join(games, TEAM_GAME_KEY), SEGMENT_KEY)
            .filter(situation.holds_standing(F.col("location"), F.col("home_lead")))
            .withColumn("filter_name", F.lit(name))
        )

    lineup_key = ["filter_name", *TEAM_SEASON_KEY, "group_id"]
    totals = (
        union_by_name(compute_situation_stats(*entry) for entry in situations.items())
        .groupBy(*lineup_key)
        .agg(
            F.count_distinct("game_id").alias("gp"),
            (F.sum("seconds") / 60).alias("min_played"),
            (sum_if(is_own_team, "pts") - sum_if(~is_own_team, "pts")).alias(
                "plus_minus"
            ),
            *(
                sum_if(is_own_team, stat).alias(stat)
                for stat in ("pts", *_stat_conditions())
            ),
        )
        .withColumn("possessions", possessions_x100() / 100)
    )
    stats_to_scale = (
        [*_LINEUP_STATS, "min_played"] if per_mode == PER_GAME else _LINEUP_STATS
    )
    return scale_to_mode(totals, stats_to_scale, per_mode).select(
        *lineup_key, "gp", "min_played", *_LINEUP_STATS
    )


def compute_advanced_box_scores(
    play_by_play: DataFrame,
    box_scores: DataFrame,
    start_period: int = 0,
    end_period: int = 10,
) -> DataFrame:
    """Compute advanced stats per player and game from on-court plays in the given period range.

    Ratings are points per 100 possessions, using the mean of both teams' possession estimates.
    ``ast_pct`` is the share of teammates' field goals that the player assisted. ``oreb_pct`` and
    ``dreb_pct`` are the player's shares of available offensive and defensive rebounds.
    """
    is_play = (
        event.is_event_type(
            *event.SHOTS, event.FREE_THROW, event.REBOUND, event.TURNOVER
        )
        & event.team().isNotNull()
        & F.col("period_no").between(start_period, end_period)
    )
    is_made = event.is_event_type(event.MADE_SHOT)
    is_rebound = event.is_event_type(event.REBOUND)
    columns = {
        "is_play": is_play,
        "player1_id": F.when(is_play & (is_made | is_rebound), F.col("player1_id")),
        "player2_id": F.when(is_play & is_made, F.col("player2_id")),
    }
    on_court = OnCourtData.of(
        play_by_play,
        box_scores,
        *(expr.alias(name) for name, expr in columns.items()),
        # Keep attempts excluded from the stats: they determine if the next rebound is offensive.
        where=is_play | event.is_event_type(*event.SHOTS, event.FREE_THROW),
        only=[*columns, "eventmsgtype", "scorer", "points", "last_shot"],
        **_last_shot_step(),
    )
    plays = on_court.events.filter("is_play")

    # Join each player to both teams' segment totals, plus only the plays credited to that player.
    player_id = F.col("player_id")
    is_own_team = F.col("scorer") == F.col("team_id")
    is_total = F.isnull("actor") & F.isnull("helper")
    is_actor = F.col("actor").eqNullSafe(player_id)
    is_assister = F.col("helper").eqNullSafe(player_id)
    opportunity_columns = {
        "own_fgm": F.when(is_own_team, F.col("fgm")),
        "attacking_reb": F.when(is_own_team, F.col("oreb")).otherwise(F.col("dreb")),
        "defending_reb": F.when(is_own_team, F.col("dreb")).otherwise(F.col("oreb")),
    }

    def rebound_pct(rebound_column: str) -> Column:
        return F.try_divide(
            sum_if(is_actor, rebound_column), sum_if(is_total, rebound_column)
        )

    poss = F.sum(F.when(is_total, possessions_x100())) / 200
    pts_scored = sum_if(is_own_team, "pts")
    pts_allowed = sum_if(~is_own_team, "pts")
    rating_points = {
        "off_rating": pts_scored,
        "def_rating": pts_allowed,
        "net_rating": pts_scored - pts_allowed,
    }
    teammate_fgm = sum_if(is_total, "own_fgm") - sum_if(is_actor, "own_fgm")
    team_games_with_starters = (
        box_scores.filter(is_starter()).select(*TEAM_GAME_KEY).distinct()
    )
    return (
        on_court.seen(
            union_by_name(
                [
                    _extract_player_credits(plays),
                    _aggregate_segment_stats(plays, timed=False),
                ]
            )
        )
        .filter(player_id.isNotNull() & (is_total | is_actor | is_assister))
        .withColumns(opportunity_columns)
        .groupBy(*TEAM_GAME_PLAYER_KEY)
        .agg(
            poss.alias("poss"),
            *(
                F.when(poss > 0, 100 * pts / poss).alias(name)
                for name, pts in rating_points.items()
            ),
            F.try_divide(
                sum_if(is_assister & ~is_actor, "own_fgm"), teammate_fgm
            ).alias("ast_pct"),
            rebound_pct("attacking_reb").alias("oreb_pct"),
            rebound_pct("defending_reb").alias("dreb_pct"),
        )
        .transform(join_summary, team_games_with_starters, TEAM_GAME_KEY, "left_semi")
    )
