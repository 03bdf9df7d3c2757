"""Tests for report filters and parameters."""

from datetime import date

import pytest

from courtledger.catalog import with_shared_ctes
from courtledger.plans.filters import (
    PlayerBioFilter,
    GameFilter,
    PlayerFilter,
    SituationFilter,
)
from courtledger.plans.games import box_scores, clutch
from courtledger.plans.games.queries import daily_scoreboard, line_scores
from courtledger.plans.lineups import from_events, units
from courtledger.plans.players import seasons
from courtledger.sources import schemas
from courtledger.sources.dataset import Dataset
from courtledger.sources.literals import literal_dataframe
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)

TOURING_TEAM_ID = 7300000000

GAME_FILTERS = {
    "FROM club_lines WHERE game_id LIKE '004%' AND season = '2024-25'": GameFilter(
        "Playoffs", "2024-25"
    ),
    "FROM club_lines WHERE location = 'Home' AND wl = 'L' AND month(game_date) = 10": GameFilter(
        season_type=None, location="Home", outcome="L", month=10
    ),
    "FROM regular_lines WHERE game_date BETWEEN '2024-02-16' AND '2024-07-31'": GameFilter(
        date_from=date(2023, 9, 1), date_to=date(2024, 12, 31), season_segment="Post"
    ),
    f"""FROM regular_paired JOIN teams USING (team_id)
    WHERE opp.team_id = {TOURING_TEAM_ID} AND conference = 'West'""": GameFilter(
        opponent_id=TOURING_TEAM_ID, conference="West"
    ),
}


@pytest.fixture(scope="module")
def data(spark, folders):
    return Dataset(spark, folders["small"])


@pytest.mark.parametrize("source", GAME_FILTERS, ids=range(len(GAME_FILTERS)))
def test_game_filter_keeps_only_matching_games(data, source):
    filtered_df = GAME_FILTERS[source].restrict(
        data.team_games, data.team_games, data.teams
    )
    expected = run_sql(
        data.folder, with_shared_ctes(f"SELECT game_id, team_id {source}")
    )
    assert expected
    assert_same_rows(filtered_df.select("game_id", "team_id").distinct(), expected)


def test_player_filter_is_pushed_down_to_scan(data):
    player_id = data.box_scores.first().player_id
    career_df = seasons.compute_career_totals(
        PlayerFilter(player_id).restrict(data.box_scores, data.players)
    )
    assert collect_sorted_tuples(career_df.select("player_id").distinct()) == [
        (player_id,)
    ]
    assert f"EqualTo(player_id,{player_id})" in get_physical_plan(
        career_df, "formatted"
    )


def test_reports_use_predicate_pushdown_and_column_pruning(data):
    scoreboard_plan = get_physical_plan(
        daily_scoreboard(data.spark, data.folder), "formatted"
    )
    assert (
        "EqualTo(game_date,2025-12-25)" in scoreboard_plan
        and "fga" not in scoreboard_plan
    )
    line_scores_plan = get_physical_plan(
        line_scores(data.spark, data.folder), "formatted"
    )
    assert (
        "GreaterThanOrEqual(period_no,1)" in line_scores_plan
        and "neutraldescription" not in line_scores_plan
    )


@pytest.mark.parametrize(
    ("window", "standing", "shooters"),
    [
        (clutch.Clutch(), clutch.EITHER_WAY, [2, 3, 4]),
        (clutch.Clutch(), clutch.AHEAD_OR_TIED, [2]),
        (clutch.Clutch(), clutch.BEHIND_OR_TIED, [3, 4]),
        (clutch.Clutch(seconds_left=30), clutch.EITHER_WAY, [4]),
        (clutch.Clutch(point_diff=2), clutch.EITHER_WAY, [2, 4]),
    ],
)
def test_clutch_parameters(spark, window, standing, shooters):
    baskets = [("home", "5:01", "2"), ("home", "5:00", "4"), ("visitor", "1:00", "2")]
    rows = [
        {"game_id": "g", "season": "s", "period_no": 4, "eventmsgtype": 1}
        | {"eventnum": event_num, "player1_id": event_num, "player1_team_id": len(side)}
        | {f"{side}description": "Layup", "pctimestring": clock, "scoremargin": margin}
        for event_num, (side, clock, margin) in enumerate(
            [*baskets, ("visitor", "0:30", "TIE")], 1
        )
    ]
    stats_df = clutch.compute_player_stats(
        literal_dataframe(spark, rows, schemas.PLAY_BY_PLAY), window, standing
    )
    assert [
        player_id for (player_id,) in collect_sorted_tuples(stats_df, "player_id")
    ] == shooters


def test_empty_filter_values_are_ignored():
    assert GameFilter(season="", month=0, opponent_id="0") == GameFilter()
    assert GameFilter(within_division=False) != GameFilter()
    assert SituationFilter(period=0, game_segment="") == SituationFilter()


def test_events_are_filtered_by_game_and_totals_by_season(data):
    losses_filter = GameFilter(team_id=TOURING_TEAM_ID, outcome="L")
    filtered_df = losses_filter.restrict(data.play_by_play, data.team_games, data.teams)
    sql = f"""SELECT count(*) AS n FROM play_by_play WHERE game_id IN (
        SELECT game_id FROM regular_lines WHERE team_id = {TOURING_TEAM_ID} AND wl = 'L')"""
    assert (
        0 < filtered_df.count() == run_sql(data.folder, with_shared_ctes(sql))[0]["n"]
    )
    season_df = GameFilter(season="2024-25").restrict(
        data.lineups, data.team_games, data.teams
    )
    assert collect_sorted_tuples(season_df.select("season").distinct()) == [
        ("2024-25",)
    ]
    with pytest.raises(ValueError, match="from the events"):
        losses_filter.restrict(data.lineups, data.team_games, data.teams)


def test_lineup_quarter_points_sum_to_half_total(data):
    situations = {f"Q{period}": SituationFilter(period=period) for period in (1, 2)}
    situations["half"] = SituationFilter(game_segment="First Half")
    tables = (data.play_by_play, data.box_scores, data.team_games, data.teams)
    stats_df = from_events.compute_lineup_stats(*tables, situations, per_mode="Totals")
    points = dict(collect_sorted_tuples(stats_df.groupBy("filter_name").sum("pts")))
    assert points["Q1"] + points["Q2"] == points["half"] > 0


def test_country_filter_ignores_case_and_trailing_whitespace(data):
    bios_df = data.player_bios
    assert set(
        collect_sorted_tuples(
            PlayerBioFilter(drafted=False).restrict(bios_df, bios_df), "draft_year"
        )
    ) == {(None,)}
    filtered_df = PlayerBioFilter(country="veldmark").restrict(bios_df, bios_df)
    assert set(collect_sorted_tuples(filtered_df, "country")) == {
        ("Veldmark",),
        ("Veldmark ",),
        ("VELDMARK",),
    }


def test_lineup_ratings_exclude_rows_with_null_stats(spark):
    valid_stats = {"pts": 30, "plus_minus": 5, "fga": 20, "fta": 0, "oreb": 1, "tov": 6}
    lineup_stats = {
        "1-2-3-4-5": valid_stats,
        "5-4-3-2-1": valid_stats | {"fga": None},
        "2-3-4-5-6": valid_stats | {"pts": None},
    }
    rows = [
        {"season": "s", "team_id": 1, "group_id": group_id} | lineup_stats[group_id]
        for group_id in lineup_stats
    ]
    ratings_df = units.compute_ratings(literal_dataframe(spark, rows, schemas.LINEUPS))
    assert collect_sorted_tuples(
        ratings_df, "group_id", "possessions", "off_rating", "def_rating"
    ) == [
        ("-1-2-3-4-5-", 25, 120, 100),
        ("-2-3-4-5-6-", None, None, None),
    ]


def test_period_totals_split_traded_player_by_team(spark):
    plays = [
        {"game_id": "a", "eventmsgtype": 1, "player1_id": 7, "player1_team_id": 1},
        {"game_id": "b", "eventmsgtype": 2, "player1_team_id": 1, "player3_id": 7},
    ]
    plays = [play | {"season": "s", "eventnum": 1, "period_no": 1} for play in plays]
    box_score_row = {"game_id": "b", "player_id": 7, "team_id": 2}
    totals_df = box_scores.aggregate_by_period(
        literal_dataframe(spark, plays, schemas.PLAY_BY_PLAY),
        literal_dataframe(spark, [box_score_row], schemas.BOX_SCORES),
    )
    assert collect_sorted_tuples(totals_df, "team_id", "pts", "blk") == [
        (1, 2, 0),
        (2, 0, 1),
    ]


def test_invalid_parameters_raise_value_error(data):
    with pytest.raises(ValueError, match="season type"):
        GameFilter("Summer").condition()
    with pytest.raises(ValueError, match="modes"):
        seasons.compute_per_mode_stats(data.box_scores, modes=["Per40"])
    with pytest.raises(ValueError, match="1 to 5"):
        units.groups(data.lineups, sizes=[6])
