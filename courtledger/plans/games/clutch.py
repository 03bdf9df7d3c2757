"""Clutch time: the last minutes of close games."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.basketball import true_shooting_pct
from courtledger.operators.running import (
    UNBOUNDED_FRAME,
    running_total,
    with_running_aggregates,
)
from courtledger.plans.games.events import (
    EVENT_KEY,
    get_game_events,
    hot_games,
    margin_before,
)
from courtledger.plans.players.lines import PLAYER_GAME_KEY, ROSTER_KEY
from courtledger.plans.scaling import scale_to_mode
from courtledger.plans.teams.games import TEAM_GAME_KEY

EITHER_WAY = "Ahead or Behind"
AHEAD_OR_TIED = "Ahead or Tied"
BEHIND_OR_TIED = "Behind or Tied"


@dataclass(frozen=True)
class Clutch:
    """The last ``seconds_left`` of the fourth quarter or overtime, with a margin up to ``point_diff``."""

    seconds_left: int = 300
    point_diff: int = 5

    def is_late(self, clock: Column) -> Column:
        """Return whether an event is in the last ``seconds_left`` of the fourth quarter or overtime."""
        return (F.col("period_no") >= event.QUARTERS) & (clock <= self.seconds_left)

    def applies(self) -> Column:
        """Return whether an event with ``clock`` and ``margin_before`` is clutch; never null."""
        is_close = F.abs("margin_before") <= self.point_diff
        return F.coalesce(self.is_late(F.col("clock")) & is_close, F.lit(False))

    def events(self, play_by_play: DataFrame, *columns: Column | str) -> DataFrame:
        """Return clutch events with ``clock``, ``margin_before`` and the given columns.

        Earlier events are shuffled only if they have a score margin.
        """
        return get_game_events(
            play_by_play,
            ["period_no", event.clock(), event.margin(), *columns],
            margin_before(),
            where=F.col("scoremargin").isNotNull() | self.is_late(event.clock()),
        ).filter(self.applies())


def matches_lead_state(lead: Column, lead_state: str) -> Column:
    """Return whether ``lead`` matches ``lead_state``: ahead or tied, behind or tied, or either."""
    conditions = {
        EITHER_WAY: F.lit(True),
        AHEAD_OR_TIED: lead >= 0,
        BEHIND_OR_TIED: lead <= 0,
    }
    if lead_state not in conditions:
        raise ValueError(f"Choose from {list(conditions)}.")
    return conditions[lead_state]


def _shooter_id() -> Column:
    return F.col("player1_id").alias("player_id")


def _side_sign() -> Column:
    """Return 1 if an event has only a home description, -1 if only a visitor description, else 0."""
    has_home, has_visitor = (
        F.col(name).isNotNull() for name in ("homedescription", "visitordescription")
    )
    return (has_home.cast("int") - has_visitor.cast("int")).alias("side")


def _filter_clutch_events(
    play_by_play: DataFrame, clutch: Clutch, lead_state: str, *columns
) -> DataFrame:
    """Return clutch events where the acting team's lead before the event matches ``lead_state``."""
    if lead_state == EITHER_WAY:
        return clutch.events(play_by_play, *columns)
    events_df = with_running_aggregates(
        clutch.events(play_by_play, *columns, _side_sign()),
        TEAM_GAME_KEY,
        ["eventnum"],
        {"sides": running_total(F.col("side"), UNBOUNDED_FRAME)},
        hot=hot_games(play_by_play),
    )
    return events_df.filter(
        matches_lead_state(F.signum("sides") * F.col("margin_before"), lead_state)
    )


def compute_player_stats(
    play_by_play: DataFrame,
    clutch: Clutch = Clutch(),
    lead_state: str = EITHER_WAY,
    club_games: DataFrame | None = None,
    period: int | None = None,
    per_mode: str | None = None,
) -> DataFrame:
    """Aggregate each player's clutch shots, free throws, rebounds and turnovers per season.

    ``club_games`` filters to the given team games, and ``period`` to a single period. Stats are
    integer totals unless scaled by ``per_mode``.
    """
    columns = ("season", "eventmsgtype", _shooter_id(), event.team(), event.points())
    stat_conditions = {
        stat: condition
        for stat, condition in event.box_score_counts().items()
        if stat != "pf"
    }
    events_df = _filter_clutch_events(play_by_play, clutch, lead_state, *columns)
    if club_games is not None:
        events_df = events_df.join(club_games, TEAM_GAME_KEY, "left_semi")
    if period:
        events_df = events_df.filter(F.col("period_no") == period)
    stats_df = (
        events_df.filter(
            event.is_event_type(
                *event.SHOTS, event.FREE_THROW, event.REBOUND, event.TURNOVER
            )
        )
        .dropna(subset=["player_id", "team_id"])
        .groupBy(*ROSTER_KEY)
        .agg(
            F.count_distinct("game_id").alias("gp"),
            *(
                F.count_if(condition).alias(stat)
                for stat, condition in stat_conditions.items()
            ),
            F.sum("points").alias("pts"),
        )
        .withColumn("pts_per_game", F.col("pts") / F.col("gp"))
        .withColumn("fg_pct", F.try_divide("fgm", "fga"))
    )
    return (
        scale_to_mode(stats_df, [*stat_conditions, "pts"], per_mode)
        if per_mode
        else stats_df
    )


def get_clutch_shots(
    play_by_play: DataFrame, box_scores: DataFrame, clutch: Clutch = Clutch()
) -> DataFrame:
    """Return clutch field goal attempts with the shooter's game points and true shooting percentage."""
    game_stats_df = box_scores.select(
        *PLAYER_GAME_KEY,
        F.col("pts").alias("game_pts"),
        true_shooting_pct().alias("game_ts_pct"),
    )
    return (
        clutch.events(
            play_by_play, "eventmsgtype", _shooter_id(), event.team(), event.points()
        )
        .filter(event.is_event_type(*event.SHOTS))
        .join(game_stats_df.distinct(), PLAYER_GAME_KEY, "left")
        .select(
            *EVENT_KEY,
            "period_no",
            F.col("clock").alias("seconds_left"),
            "margin_before",
            "player_id",
            "team_id",
            "points",
            "game_pts",
            "game_ts_pct",
        )
    )
