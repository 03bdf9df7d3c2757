"""Tests for on-court lineups and advanced box scores, using synthetic games."""

import pytest

from courtledger.functions.events import (
    FOUL,
    MADE_SHOT,
    MISSED_SHOT,
    REBOUND,
    SUBSTITUTION,
)
from courtledger.plans.lineups.from_events import compute_advanced_box_scores
from courtledger.plans.lineups.on_court import get_lineups_at_events
from courtledger.sources import schemas
from courtledger.sources.literals import literal_dataframe
from tests.support.tables import collect_shuffle_stats, collect_sorted_tuples

STARTING_LINEUPS = {1: range(1, 6), 2: range(11, 16)}


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, so small tables shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_play(kind, team_id, player1_id=None, player2_id=None, **overrides):
    ids = {
        "player1_team_id": team_id,
        "player1_id": player1_id,
        "player2_id": player2_id,
    }
    return (
        {"game_id": "g", "season": "s", "period_no": 2, "eventmsgtype": kind}
        | ids
        | overrides
    )


def tables(spark, plays, copies=1, **starters):
    """Build play-by-play and box score DataFrames, numbering the plays in order.

    `starters` maps each game ID to its starting player IDs by team.
    """
    events = [{"eventnum": event_num} | row for event_num, row in enumerate(plays)]
    box_score_rows = [
        {
            "game_id": game_id,
            "team_id": team_id,
            "player_id": player,
            "start_position": "G",
        }
        for game_id, teams in starters.items()
        for team_id, players in teams.items()
        for player in players
    ]
    return (
        literal_dataframe(spark, events * copies, schemas.PLAY_BY_PLAY),
        literal_dataframe(spark, box_score_rows * copies, schemas.BOX_SCORES),
    )


def listing(spark, *group_ids):
    rows = [
        {"team_id": 1, "season": "s", "group_id": group_id} for group_id in group_ids
    ]
    return literal_dataframe(spark, rows, schemas.LINEUPS)


def make_alternating_substitutions(n_substitutions):
    """Build plays where players 1 and 6 alternate and each substitute scores, assisted by 2."""
    plays = []
    for i in range(n_substitutions):
        player_out, player_in = (6, 1) if i % 2 else (1, 6)
        plays += [
            make_play(SUBSTITUTION, 1, player_out, player_in),
            make_play(MADE_SHOT, 1, player_in, 2),
        ]
    return plays


def test_players_are_not_shuffled_per_segment(shuffling_spark):
    plays = make_alternating_substitutions(200)
    box_df = compute_advanced_box_scores(
        *tables(shuffling_spark, plays, g=STARTING_LINEUPS)
    )
    assert max(row_count for _, row_count in collect_shuffle_stats(box_df)) <= len(
        plays
    )
    assert collect_sorted_tuples(
        box_df.filter("player_id IN (1, 2, 6, 11)"), "player_id", "poss", "ast_pct"
    ) == [
        (1, 50, None),
        (2, 100, 1),
        (6, 50, None),
        (11, 100, None),
    ]


@pytest.mark.parametrize("copies", [1, 2])
def test_advanced_box_scores_handle_missing_and_inconsistent_players(spark, copies):
    plays = [
        make_play(MISSED_SHOT, 1, 1, period_no=1),
        make_play(
            REBOUND, 1, 2
        ),  # Offensive rebound of a shot outside the period range
        make_play(MISSED_SHOT, None),
        make_play(REBOUND, 1),  # Defensive rebound of a shot with a null team
        make_play(MADE_SHOT, 1, None, 1),
        make_play(MADE_SHOT, 1, 2, 2),  # Assist credited to the shooter
        make_play(MADE_SHOT, 1),
        make_play(REBOUND, 1, 11),  # Rebound credited to an opponent
        make_play(SUBSTITUTION, 3, None, 21),  # Team has no starters
        make_play(SUBSTITUTION, None, 2, 9),
        make_play(SUBSTITUTION, 1, 1, None),
        make_play(MADE_SHOT, 1, 1, 2),  # Shooter was already substituted out
        make_play(None, 1, 2),
        make_play(MADE_SHOT, 1, 2, game_id=None),
        make_play(FOUL, 1, 1, game_id="h"),
    ]
    starters = {1: [1, 2], 2: [11, None]}
    box_df = compute_advanced_box_scores(
        *tables(spark, plays, copies, g=starters, h=starters), 2, 4
    )
    assert collect_sorted_tuples(
        box_df, "player_id", "poss", "ast_pct", "oreb_pct", "dreb_pct"
    ) == [
        (1, 0.5, 1 / 3, 0, 0),
        (2, 1, 1 / 3, 0.5, 0),
        (11, 1, None, 0, 0.5),
    ]
    assert collect_sorted_tuples(box_df, "player_id", "off_rating", "def_rating") == [
        (1, 1200, 0),
        (2, 800, 0),
        (11, 0, 800),
    ]


def test_advanced_box_scores_are_empty_without_events_or_starters(spark):
    assert compute_advanced_box_scores(*tables(spark, [], g=STARTING_LINEUPS)).isEmpty()
    assert compute_advanced_box_scores(
        *tables(spark, make_alternating_substitutions(2))
    ).isEmpty()


def test_lineup_join_shuffles_events_once_for_unskewed_games(shuffling_spark):
    plays = make_alternating_substitutions(100) + [make_play(FOUL, 1, 2)] * 100
    lineups_df = get_lineups_at_events(
        *tables(shuffling_spark, plays, g=STARTING_LINEUPS), listing(shuffling_spark)
    )
    assert [
        shuffle for shuffle in collect_shuffle_stats(lineups_df) if shuffle[1] >= 200
    ] == [(["game_id"], 300)]


@pytest.mark.parametrize(
    "session, turns", [("shuffling_spark", 300), ("splitting_spark", 20)]
)
def test_long_or_skewed_games_join_events_to_lineups_by_block(request, session, turns):
    spark = request.getfixturevalue(session)
    plays = make_alternating_substitutions(turns)
    lineups_df = get_lineups_at_events(
        *tables(spark, plays, g=STARTING_LINEUPS), listing(spark, "5-4-3-2-1")
    )
    assert (["game_id", "block"], len(plays)) in collect_shuffle_stats(lineups_df)
    expected = []
    for event_num in range(len(plays)):
        lineup = (
            ("-1-2-3-4-5-", 5, True)
            if event_num // 2 % 2
            else ("-2-3-4-5-6-", 5, False)
        )
        expected += [
            ("g", event_num, 1, *lineup),
            ("g", event_num, 2, "-11-12-13-14-15-", 5, False),
        ]
    assert sorted(lineups_df.collect()) == expected


@pytest.mark.parametrize("copies", [1, 2])
def test_lineups_handle_malformed_or_absent_substitutions(spark, copies):
    plays = [
        make_play(SUBSTITUTION, 1, 1, None),
        make_play(SUBSTITUTION, None, None, 9),
        make_play(SUBSTITUTION, 3, None, 21),  # Team has no starters
        make_play(None, 1, 2),
        make_play(SUBSTITUTION, 1, 7, 7),
        make_play(SUBSTITUTION, 1, None, 1, eventnum=2**31 - 1),
        make_play(FOUL, 1, game_id="quiet"),
        make_play(FOUL, 1, game_id="quiet", season=None),
        make_play(FOUL, 1, game_id="unknown"),
        make_play(FOUL, 1, game_id=None),
    ]
    input_dfs = tables(
        spark,
        plays,
        copies,
        g={1: [1]},
        quiet={1: STARTING_LINEUPS[1]},
        uncharted=STARTING_LINEUPS,
    )
    assert collect_sorted_tuples(
        get_lineups_at_events(
            *input_dfs, listing(spark, "-1-2-3-4-5-", "5-4-3-2-1", None)
        )
    ) == [
        *(("g", event_num, 1, "-", 0, False) for event_num in range(3)),
        ("g", 4, 1, "-7-", 1, False),
        ("g", 2**31 - 1, 1, "-1-7-", 2, False),
        ("quiet", 6, 1, "-1-2-3-4-5-", 5, True),
        ("quiet", 7, 1, "-1-2-3-4-5-", 5, False),
    ]


def test_lineups_are_empty_without_events(spark):
    assert get_lineups_at_events(
        *tables(spark, [], g=STARTING_LINEUPS), listing(spark)
    ).isEmpty()
