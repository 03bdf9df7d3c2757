"""Possession, fast-break and miscellaneous scoring stats derived from play-by-play events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import sum_if
from courtledger.operators.running import previous_non_null, running_count
from courtledger.plans.games.events import get_game_events

POSSESSION_KEY = ["game_id", "possession_no"]
FAST_BREAK_SECONDS = 7
PAINT_FEET = 8


def _is_possession_event() -> Column:
    return event.is_event_type(*event.SHOTS, event.FREE_THROW, event.TURNOVER)


def get_possession_events(play_by_play: DataFrame, *columns: str) -> DataFrame:
    """Return shots, free throws and turnovers with their ``possession_no`` and the given columns.

    A possession is a consecutive sequence of these events by one team in one period. Unless it
    starts the period, its first event carries the previous event's type and clock in
    ``after_type`` and ``after_clock``.
    """
    same_period = F.col("before.period_no").eqNullSafe(F.col("period_no"))
    same_team = F.col("before.team_id") == F.col("team_id")
    events = get_game_events(
        play_by_play,
        [
            "period_no",
            "eventmsgtype",
            event.team(),
            event.clock(),
            event.points(),
            *columns,
        ],
        {
            "before": previous_non_null(
                F.struct("team_id", "period_no", "eventmsgtype", "clock")
            )
        },
        {"possession_no": running_count(~(same_period & same_team))},
        where=_is_possession_event() & event.team().isNotNull(),
    )
    is_possession_change = same_period & ~same_team
    return events.withColumns(
        {
            "possession_no": F.col("possession_no").cast("int"),
            "after_type": F.when(is_possession_change, F.col("before.eventmsgtype")),
            "after_clock": F.when(is_possession_change, F.col("before.clock")),
        }
    ).drop("before")


def summarize_possessions(play_by_play: DataFrame) -> DataFrame:
    """Return one row per possession with its event sequence, points and duration in seconds."""
    sorted_events = F.sort_array(F.collect_list(F.struct("eventnum", "eventmsgtype")))
    event_path = F.array_join(sorted_events["eventmsgtype"].cast("array<string>"), "-")
    duration = F.max("after_clock") - F.max_by("clock", "eventnum")
    return (
        get_possession_events(play_by_play)
        .groupBy(*POSSESSION_KEY, "team_id", "period_no")
        .agg(
            F.min("eventnum").alias("first_eventnum"),
            F.max("eventnum").alias("last_eventnum"),
            F.count("*").alias("n_events"),
            F.sum("points").alias("points"),
            event_path.alias("event_path"),
            F.when(duration >= 0, duration).alias("seconds"),
        )
    )


def compute_fast_breaks_allowed(
    play_by_play: DataFrame, max_seconds: int = FAST_BREAK_SECONDS
) -> DataFrame:
    """Compute the fast breaks and fast-break points each team allows, by season and origin.

    A fast break is an opponent's shot within ``max_seconds`` of a ``steal`` or a defensive
    ``rebound``.
    """
    team = F.col("team_id")
    previous_chance = F.col("before.chance")
    is_steal = event.is_event_type(event.TURNOVER) & F.col("player2_id").isNotNull()
    is_defensive_rebound = event.is_event_type(event.REBOUND) & (
        F.col("last.missed_by") != team
    )
    missed_by = F.when(event.is_event_type(event.MISSED_SHOT), team).alias("missed_by")

    def build_chance(defending_team: Column, origin: str) -> Column:
        return F.struct(
            "season", defending_team.alias("team_id"), F.lit(origin).alias("origin")
        )

    new_chance = F.when(
        F.col("is_steal") & team.isNotNull(), build_chance(team, "steal")
    ).when(is_defensive_rebound, build_chance(F.col("last.missed_by"), "rebound"))
    is_break = (
        event.is_event_type(*event.SHOTS)
        & (team != previous_chance["team_id"])
        & (F.col("before.period_no") == F.col("period_no"))
        & (F.col("before.clock") - F.col("clock")).between(0, max_seconds)
    )
    columns = [
        "season",
        "period_no",
        "eventmsgtype",
        event.team(),
        event.clock(),
        event.points(),
    ]
    events = get_game_events(
        play_by_play,
        [*columns, is_steal.alias("is_steal")],
        {"last": previous_non_null(F.struct(missed_by))},
        {
            "before": previous_non_null(
                F.struct(new_chance.alias("chance"), "period_no", "clock")
            )
        },
    )
    # Count a chance on the steal or rebound row, and a fast break on the following shot row.
    return (
        events.withColumns(
            {"is_break": is_break, "chance": new_chance.when(is_break, previous_chance)}
        )
        .filter(F.col("chance").isNotNull())
        .groupBy("chance.season", "chance.team_id", "chance.origin")
        .agg(
            (F.count("*") - F.count_if("is_break")).alias("chances"),
            F.count_if("is_break").alias("breaks"),
            sum_if(F.col("is_break"), "points").alias("break_points"),
        )
        .withColumn("points_per_chance", F.col("break_points") / F.col("chances"))
    )


def _in_paint() -> Column:
    """Flag made shots within ``PAINT_FEET``, using the home description or else the visitor one."""
    description_columns = ("homedescription", "visitordescription")
    distances = (
        F.regexp_extract(name, r"(?<!\d)(\d++)'", 1).try_cast("double")
        for name in description_columns
    )
    return (
        event.is_event_type(event.MADE_SHOT) & (F.coalesce(*distances) <= PAINT_FEET)
    ).alias("in_paint")


def compute_misc_stats(
    play_by_play: DataFrame, max_seconds: int = FAST_BREAK_SECONDS
) -> DataFrame:
    """Compute each player's season points by category, blocked attempts and fouls drawn.

    Points are off a turnover if the previous possession in the same period ended in one, and
    fast-break points if scored within ``max_seconds`` of that possession's end. They are
    second-chance points if the team has rebounded during the current possession. Categories
    can overlap.
    """
    team = F.col("team_id")
    is_foul = event.is_event_type(event.FOUL)
    is_play = _is_possession_event() & team.isNotNull()
    previous_play = F.when(
        F.col("before.period_no") == F.col("period_no"), F.col("before")
    )
    is_possession_start = is_play & ~previous_play["team_id"].eqNullSafe(team)
    new_possession = F.when(
        is_possession_start,
        F.struct("eventnum", "team_id", previous_play.alias("origin")),
    )
    is_offensive_rebound = event.is_event_type(event.REBOUND) & (
        team == F.col("ongoing.team_id")
    )
    fouled_player = F.struct(
        F.col("player2_id").alias("id"), F.col("player2_team_id").alias("club")
    )
    primary_player = F.struct(
        F.col("player1_id").alias("id"), F.col("player1_team_id").alias("club")
    )
    is_blocked = (
        event.is_event_type(event.MISSED_SHOT) & F.col("player3_id").isNotNull()
    )
    columns = [
        *(
            "season",
            "period_no",
            "eventmsgtype",
            event.team(),
            event.clock(),
            event.points(),
        ),
        F.when(is_foul, fouled_player).otherwise(primary_player).alias("player"),
        is_blocked.alias("is_blocked"),
        _in_paint(),
    ]
    events = get_game_events(
        play_by_play,
        columns,
        {
            "before": previous_non_null(
                F.when(is_play, F.struct(team, "period_no", "eventmsgtype", "clock"))
            )
        },
        {"ongoing": previous_non_null(new_possession)},
        {
            "regained_at": previous_non_null(
                F.when(is_offensive_rebound, F.col("eventnum"))
            )
        },
        where=_is_possession_event() | event.is_event_type(event.REBOUND, event.FOUL),
    )
    possession = F.coalesce(new_possession, "ongoing")
    categories = {
        "pts": F.lit(True),
        "pts_off_tov": possession["origin"]["eventmsgtype"] == event.TURNOVER,
        "pts_2nd_chance": F.col("regained_at") > possession["eventnum"],
        "pts_fast_break": (possession["origin"]["clock"] - F.col("clock")).between(
            0, max_seconds
        ),
        "pts_paint": F.col("in_paint"),
    }
    return (
        events.filter(is_play | is_foul)
        .groupBy("season", F.col("player.id").alias("player_id"), F.col("player.club"))
        .agg(
            *(
                sum_if(condition, "points").alias(name)
                for name, condition in categories.items()
            ),
            F.count_if("is_blocked").alias("blka"),
            F.count_if(is_foul).alias("pfd"),
        )
        .withColumnRenamed("club", "team_id")
        .dropna(subset=["player_id", "team_id"])
    )
