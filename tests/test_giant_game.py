"""Data skew tests using a single synthetic game with far too many events for one task."""

import pytest
from pyspark.sql import functions as F

from courtledger.plans.games import events, possessions
from courtledger.plans.lineups import on_court
from courtledger.sources import schemas
from courtledger.sources.literals import literal_dataframe
from tests.support.tables import get_physical_plan, collect_sorted_tuples

N_EVENTS = 200_000
SUBSTITUTION_AT = 150_000
STARTERS = [
    {"game_id": "giant", "team_id": 1, "player_id": player_id, "start_position": "G"}
    for player_id in range(1, 6)
]


@pytest.fixture(scope="module")
def play_by_play(spark):
    """Generate made shots for team 1, with one substitution of player 6 for player 1."""
    is_substitution = F.col("id") == SUBSTITUTION_AT
    events_df = spark.range(N_EVENTS).select(
        F.lit("giant").alias("game_id"),
        F.col("id").cast("int").alias("eventnum"),
        F.when(is_substitution, 8).otherwise(1).alias("eventmsgtype"),
        *(
            F.lit(1).alias(name)
            for name in ("period_no", "player1_id", "player1_team_id")
        ),
        F.when(is_substitution, 6).alias("player2_id"),
    )
    return literal_dataframe(spark, [], schemas.PLAY_BY_PLAY).unionByName(
        events_df, allowMissingColumns=True
    )


def test_skewed_game_is_detected_as_hot_key(play_by_play):
    assert len(events.hot_games(play_by_play).hashes) == 1


def test_possession_spans_chunk_boundaries(play_by_play):
    (possession,) = possessions.summarize_possessions(play_by_play).collect()
    assert (possession.n_events, possession.last_eventnum) == (
        N_EVENTS - 1,
        N_EVENTS - 1,
    )
    assert possession.event_path == "-".join("1" * (N_EVENTS - 1))


def test_points_are_attributed_to_lineups_before_and_after_substitution(
    spark, play_by_play
):
    lineups_df = on_court.plus_minus(
        play_by_play, literal_dataframe(spark, STARTERS, schemas.BOX_SCORES)
    )
    assert collect_sorted_tuples(lineups_df, "group_id", "pts_for") == [
        ("-1-2-3-4-5-", 2 * SUBSTITUTION_AT),
        ("-2-3-4-5-6-", 2 * (N_EVENTS - SUBSTITUTION_AT - 1)),
    ]


def test_game_with_many_substitutions_is_sorted_once_and_split_into_blocks(
    spark, play_by_play
):
    # Players 1 and 6 replace each other at every other event; the other four stay on court.
    event_num = F.col("eventnum")
    outgoing_id = F.when(event_num % 4 == 1, 1).otherwise(6).cast("bigint")
    overrides = {
        "eventmsgtype": F.when(event_num % 2 == 1, 8).otherwise(1),
        "player1_id": outgoing_id,
    }
    events_df = play_by_play.withColumns(overrides | {"player2_id": 7 - outgoing_id})
    court_data = on_court.OnCourtData.of(
        events_df, literal_dataframe(spark, STARTERS, schemas.BOX_SCORES)
    )
    assert f"Range (0, {N_EVENTS}," not in get_physical_plan(court_data.fives())
    assert (
        court_data.presence().groupBy("block").count().agg(F.max("count")).first()[0]
        < 10_000
    )
    assert collect_sorted_tuples(
        on_court.compute_lineup_totals(court_data.events, court_data.fives()),
        "group_id",
        "pts_for",
    ) == [
        ("-1-2-3-4-5-", N_EVENTS // 2),
        ("-2-3-4-5-6-", N_EVENTS // 2),
    ]
