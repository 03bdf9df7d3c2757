"""On-court lineups, reconstructed from starters and substitutions.

Substitutions by either team split a game into segments numbered from 0. Events and lineups both
carry the segment number, so they match with an equi-join and events can be pre-aggregated per
segment. Intervals spanning many segments are joined on blocks of segments, which avoids exploding
them to one row per segment. Missing substitutions are not imputed, so a lineup may not have
exactly five players.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions import events as event
from courtledger.functions.arithmetic import total, sum_if
from courtledger.functions.basketball import PLAYERS_ON_COURT, is_starter
from courtledger.functions.lineup_ids import format_group_id
from courtledger.operators.rows import join_summary, union_by_name
from courtledger.operators.running import (
    PRECEDING_FRAME,
    RunningAggregate,
    previous_non_null,
    running_count,
    running_max,
    with_running_aggregates,
)
from courtledger.plans.games.clutch import Clutch
from courtledger.plans.games.events import (
    EVENT_KEY,
    get_game_events,
    hot_games,
    margin_before,
)
from courtledger.plans.lineups.units import full_units
from courtledger.plans.teams.games import TEAM_GAME_KEY, TEAM_SEASON_KEY
from courtledger.session import checkpoint_as_table, get_shuffle_partitions

SEGMENT_KEY = ["game_id", "segment"]
BLOCK_KEY = ["game_id", "block"]
TEAM_GAME_PLAYER_KEY = [*TEAM_GAME_KEY, "player_id"]

# Range join bin size. Blocks spread a long game across tasks and limit each event's candidate
# stints to those active at the start of its block, plus one per substitution in the block.
_SEGMENTS_PER_BLOCK = 64

# Below this many substitutions, comparing each event with every lineup in its game is acceptable.
_SHORT_GAME_SEGMENTS = 4 * _SEGMENTS_PER_BLOCK


def _is_substitution() -> Column:
    return event.is_event_type(event.SUBSTITUTION)


def _segment_step() -> dict[str, RunningAggregate]:
    """Return the running aggregate for ``segment``: the count of prior ``is_substitution`` rows."""
    return {"segment": running_count(F.col("is_substitution"), PRECEDING_FRAME)}


def _segment_after() -> Column:
    """Return the segment in effect immediately after an event."""
    return (F.col("segment") + F.col("is_substitution").cast("int")).alias("segment")


def _block_index(segment_col: str) -> Column:
    return F.expr(f"{segment_col} DIV {_SEGMENTS_PER_BLOCK}")


def _range_join_spans(
    df: DataFrame, spans: DataFrame, on: Sequence[str] = BLOCK_KEY
) -> DataFrame:
    """Join rows to spans on ``segment`` between ``since`` and ``until``, keyed by block by default.

    A block has few spans regardless of its row count, so a shuffle hash join builds on the spans
    and avoids sorting the rows.
    """
    return (
        df.withColumn("block", _block_index("segment"))
        .join(spans.hint("shuffle_hash"), list(on))
        .filter(F.col("segment").between(F.col("since"), F.col("until")))
    )


@dataclass(frozen=True)
class OnCourtData:
    """Segmented ``events`` and player stints (``stays``) for a set of games.

    Each event has its ``segment``, ``scorer``, ``points`` and the ``seconds`` since the previous
    event. Late-recorded events, whose game time is earlier than their sequence number implies,
    have zero duration. A stint covers segments ``since`` through ``until``, inclusive.
    """

    events: DataFrame
    stays: DataFrame

    @classmethod
    def of(
        cls,
        play_by_play: DataFrame,
        box_scores: DataFrame,
        *columns: Column | str,
        where: Column | None = None,
        only: Sequence[str] | None = None,
        every_game: bool = False,
        **running_aggs: RunningAggregate,
    ) -> Self:
        """Sort events once, add extra columns and running aggregates, and checkpoint the result.

        ``where`` keeps only matching events and substitutions; games left without events get stints
        only if ``every_game`` is set. ``only`` restricts the sorted and checkpointed columns to
        those listed, plus the ones needed to number events and derive stints.
        """
        elapsed = event.elapsed(F.col("clock"))
        base_aggs = {"reached": running_max(elapsed, PRECEDING_FRAME)} | _segment_step()
        substitution = F.struct(
            event.team(),
            F.nullif("player1_id", "player2_id").alias("leaving"),
            F.col("player2_id").alias("entering"),
        )
        base_cols = [
            *("period_no", event.clock(), "eventmsgtype", event.points()),
            event.team().alias("scorer"),
            _is_substitution().alias("is_substitution"),
            F.when(_is_substitution(), substitution).alias("exchanged"),
        ]
        event_filter = None if where is None else where | _is_substitution()
        required_cols = [*EVENT_KEY, "segment", "is_substitution", "exchanged"]
        events = checkpoint_as_table(
            get_game_events(
                play_by_play,
                [*base_cols, *columns],
                base_aggs | running_aggs,
                where=event_filter,
            )
            .withColumn(
                "seconds",
                F.greatest(elapsed - F.greatest("reached", F.lit(0)), F.lit(0)),
            )
            .drop("reached")
            .select("*" if only is None else [*required_cols, *only])
        )
        segment = F.col("segment")
        game_segments = events.select("game_id", _segment_after())
        if every_game:
            game_segments = game_segments.union(
                play_by_play.select("game_id", F.lit(0))
            )
        transitions = with_running_aggregates(
            _get_entries_and_exits(events, box_scores, game_segments).withColumn(
                "backwards", -segment
            ),
            TEAM_GAME_PLAYER_KEY,
            ["backwards"],
            {"next_move": previous_non_null(segment)},
            hot=hot_games(play_by_play),
        )
        until = F.coalesce(F.col("next_move") - 1, "last_segment").alias("until")
        stints = transitions.filter("enters").select(
            *TEAM_GAME_PLAYER_KEY, segment.alias("since"), until
        )
        return cls(events, stints)

    def presence(self) -> DataFrame:
        """Split each player stint into one row per ``block`` it overlaps."""
        block_start = F.col("block") * _SEGMENTS_PER_BLOCK
        blocks = F.sequence(_block_index("since"), _block_index("until"))
        return (
            self.stays.withColumn("block", F.explode(blocks))
            .withColumn("since", F.greatest("since", block_start))
            .withColumn(
                "until", F.least("until", block_start + _SEGMENTS_PER_BLOCK - 1)
            )
        )

    def seen(self, df: DataFrame) -> DataFrame:
        """Join each row to every player stint active during its segment."""
        return _range_join_spans(df, self.presence())

    def units(self) -> DataFrame:
        """Return ``group_id``, ``n_players`` and ``block`` per game, segment and team with a starter."""
        return (
            self.presence()
            .repartition(*TEAM_GAME_KEY, "block")
            .withColumn("segment", F.explode(F.sequence("since", "until")))
            .groupBy(*SEGMENT_KEY, "team_id", "block")
            .agg(
                format_group_id(F.sort_array(F.collect_list("player_id"))),
                F.count("player_id").cast("int").alias("n_players"),
                F.bool_or(F.isnull("player_id")).alias("has_starter"),
            )
            .filter("has_starter")
            .drop("has_starter")
        )

    def fives(self) -> DataFrame:
        """Return the lineups from :meth:`units` that have exactly five players."""
        return (
            self.units()
            .filter(F.col("n_players") == PLAYERS_ON_COURT)
            .drop("n_players", "block")
        )


def _get_entries_and_exits(
    events: DataFrame, box_scores: DataFrame, game_segments: DataFrame
) -> DataFrame:
    """Return the segments where each player ``enters`` or exits, with the game's ``last_segment``.

    Each team with a starter also gets a null sentinel player who never exits, so the team has a
    lineup even when no player is known to be on court. Rows are exploded into an exit and an entry
    only after the shuffle.
    """
    starters = box_scores.filter(is_starter()).select(
        *TEAM_GAME_KEY, F.col("player_id").alias("entering"), F.lit(0).alias("segment")
    )
    substitutions = (
        events.filter("is_substitution")
        .select("game_id", "exchanged.*", _segment_after())
        .dropna(subset=TEAM_GAME_KEY)
    )
    last_segments = game_segments.groupBy("game_id").agg(
        F.max("segment").alias("last_segment")
    )
    is_start = F.col("segment") == 0
    enters = (is_start | (F.col("role") == 1)).alias("enters")
    return (
        join_summary(
            union_by_name([substitutions, starters]), last_segments, ["game_id"]
        )
        .select(
            "*", F.posexplode(F.array("leaving", "entering")).alias("role", "player_id")
        )
        .filter(is_start | F.col("player_id").isNotNull())
        .select(*TEAM_GAME_PLAYER_KEY, "segment", enters, "last_segment")
    )


def _build_lineup_stints(segment_lineups: DataFrame) -> DataFrame:
    """Collapse a lineup's consecutive segments within a block into one ``since``/``until`` row."""
    block_window = Window.partitionBy(*TEAM_GAME_KEY, "block").orderBy("segment")
    next_block_start = (F.col("block") + 1) * _SEGMENTS_PER_BLOCK
    return (
        segment_lineups.withColumn(
            "is_same",
            F.lag("group_id").over(block_window).eqNullSafe(F.col("group_id")),
        )
        .filter("NOT is_same")
        .withColumn(
            "until",
            F.coalesce(F.lead("segment").over(block_window), next_block_start) - 1,
        )
        .withColumnRenamed("segment", "since")
        .drop("is_same")
    )


def get_lineups_at_events(
    play_by_play: DataFrame, box_scores: DataFrame, lineups: DataFrame
) -> DataFrame:
    """Return each team's lineup at every event, and whether the provider lists it for that season.

    Lineups are built from substitution events only, then co-partitioned with the events being
    numbered. Events are reshuffled by block only if a game is too large for that.
    """
    on_court = OnCourtData.of(
        play_by_play, box_scores, where=F.lit(False), only=[], every_game=True
    )
    provider_lineups = (
        full_units(lineups)
        .groupBy("team_id", format_group_id(F.col("members")))
        .agg(F.collect_set("season").alias("listed_in"))
    )
    stints = join_summary(
        _build_lineup_stints(on_court.units()),
        provider_lineups,
        ["team_id", "group_id"],
        "left",
    )
    columns = ["season", _is_substitution().alias("is_substitution")]
    events = get_game_events(play_by_play, columns, _segment_step()).withColumn(
        "segment", _segment_after()
    )
    long_game_events = on_court.events.filter(F.col("segment") >= _SHORT_GAME_SEGMENTS)
    if hot_games(play_by_play).hashes or not long_game_events.isEmpty():
        matched = _range_join_spans(events, stints)
    else:
        # Without an explicit partition count, Spark would coalesce these partitions by compressed
        # size, which is about a tenth of the memory needed to sort their events.
        stints_by_game = stints.repartition(
            get_shuffle_partitions(stints.sparkSession), "game_id"
        )
        matched = _range_join_spans(events, stints_by_game, ["game_id"])
    in_lineups = F.coalesce(
        F.array_contains("listed_in", F.col("season")), F.lit(False)
    )
    lineup_cols = ("team_id", "group_id", "n_players", in_lineups.alias("in_lineups"))
    return matched.select(*EVENT_KEY, *lineup_cols)


def compute_lineup_totals(
    events: DataFrame, segment_lineups: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum the seconds and points of segmented events by game, five-man lineup and ``group_cols``."""
    segment_totals = events.groupBy(*SEGMENT_KEY, "scorer", *group_cols).agg(
        F.sum("seconds").alias("seconds"), F.sum("points").alias("points")
    )
    return (
        segment_totals.join(segment_lineups, SEGMENT_KEY)
        .groupBy(*TEAM_GAME_KEY, "group_id", *group_cols)
        .agg(
            F.sum("seconds").alias("seconds"),
            sum_if(F.col("scorer") == F.col("team_id"), "points").alias("pts_for"),
            sum_if(F.col("scorer") != F.col("team_id"), "points").alias("pts_against"),
        )
        .withColumn("plus_minus", F.col("pts_for") - F.col("pts_against"))
    )


def plus_minus(play_by_play: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Attribute each game's playing time and points to the five-man lineups on court."""
    on_court = OnCourtData.of(play_by_play, box_scores)
    return compute_lineup_totals(on_court.events, on_court.fives())


def compute_clutch_splits(
    play_by_play: DataFrame, box_scores: DataFrame, clutch: Clutch = Clutch()
) -> DataFrame:
    """Compute each team's clutch points for and against with each player on and off the court.

    Only on-court players are joined to segments; off-court points are derived by subtracting from
    the game totals.
    """
    event_filter = F.col("scoremargin").isNotNull() | clutch.is_late(event.clock())
    on_court = OnCourtData.of(
        play_by_play, box_scores, event.margin(), where=event_filter, **margin_before()
    )
    segment_points = (
        on_court.events.filter(
            clutch.applies() & F.col("scorer").isNotNull() & (F.col("points") > 0)
        )
        .groupBy(*SEGMENT_KEY, "scorer")
        .agg(F.sum("points").alias("points"))
    )
    game_totals = segment_points.groupBy("game_id").agg(
        F.sum("points").alias("all_pts")
    )
    team_totals = segment_points.groupBy(
        "game_id", F.col("scorer").alias("team_id")
    ).agg(F.sum("points").alias("own_pts"))
    player_games = join_summary(
        box_scores.select(*TEAM_GAME_PLAYER_KEY, "season"), game_totals, ["game_id"]
    ).distinct()
    is_own_team = F.col("scorer") == F.col("team_id")
    on_court_totals = (
        on_court.seen(segment_points)
        .groupBy(*TEAM_GAME_PLAYER_KEY)
        .agg(
            sum_if(is_own_team, "points").alias("for"),
            sum_if(~is_own_team, "points").alias("against"),
        )
    )
    return (
        player_games.join(on_court_totals, TEAM_GAME_PLAYER_KEY, "left")
        .transform(join_summary, team_totals, TEAM_GAME_KEY, "left")
        .groupBy(*TEAM_SEASON_KEY, "player_id")
        .agg(
            F.count("*").alias("gp"),
            total("for").alias("on_pts_for"),
            total("against").alias("on_pts_against"),
            (total("own_pts") - total("for")).alias("off_pts_for"),
            (total("all_pts") - total("own_pts") - total("against")).alias(
                "off_pts_against"
            ),
        )
    )
