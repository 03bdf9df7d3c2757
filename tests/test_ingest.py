"""Tests for each ingestion step, using synthetic responses."""

import json

import pytest

from courtledger.plans.audits.completeness import reconcile_box_scores
from courtledger.plans.ingest import dashboard
from courtledger.plans.ingest.artifacts import (
    ARTIFACTS,
    BOX_SCORES,
    EVENTS,
    PLAYER_TRACKING,
    PLAYERS,
    SCHEDULE,
    TEAMS,
)
from courtledger.plans.ingest.run import IngestRun, ingest
from courtledger.plans.ingest.warehouse import Warehouse
from courtledger.plans.lineups import units
from courtledger.plans.manifest.backlog import is_completed
from courtledger.plans.metrics.events import aggregate_worker_counters
from courtledger.plans.players import tracking
from courtledger.sources import schemas
from courtledger.sources.dataset import Dataset
from courtledger.sources.landing import LandingZone
from courtledger.sources.table import Table
from tests.support.made_up import (
    BOX,
    FINDER,
    SEASON,
    make_box_score,
    make_envelope,
    game,
    listing,
    payloads,
    play_by_play,
    response,
    result_set,
    make_season_responses,
)
from tests.support.tables import collect_sorted_tuples

G1, G2, G3, G4 = (f"002250000{number}" for number in range(1, 5))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def team_stats(headers, *rows, **kwargs):
    return response(
        "leaguedashteamstats", make_envelope(result_set(headers, *rows)), **kwargs
    )


def stored(warehouse, artifact, *columns):
    return collect_sorted_tuples(warehouse.flat(artifact), *columns)


@pytest.fixture(scope="module")
def landed(spark):
    """Build payloads: league 1 has one incomplete game, 2 a malformed schedule, 3 no tracking."""
    teams, players, _, lineups = make_season_responses(league_id=3)
    return payloads(
        spark,
        *(listing(G1, G2), *game(G1), make_box_score(G2, 5), *make_season_responses()),
        *(response(FINDER, "<html>", league_id=2), *make_season_responses(league_id=2)),
        *(listing(league_id=3), teams, players, lineups),
    )


@pytest.fixture(scope="module")
def run(spark, landed, tmp_path_factory):
    return ingest(
        landed, Warehouse(spark, str(tmp_path_factory.mktemp("all"))), run_id="first"
    )


def test_first_failure_stops_remaining_domains_for_league_season(run):
    report = collect_sorted_tuples(
        run.domain_report(), "league_id", "step", "outcome", "rows_written"
    )
    assert [row[2:] for row in report] == [
        *[
            ("success", 4),
            ("success", 5),
            ("success", 1),
            ("success", 2),
            ("success", 1),
        ],
        *[
            ("failed", 0),
            ("not_run", 0),
            ("not_run", 0),
            ("not_run", 0),
            ("not_run", 0),
        ],
        *[
            ("success", 0),
            ("skipped", 0),
            ("success", 1),
            ("failed", 1),
            ("not_run", 0),
        ],
    ]


def test_table_row_counts_match_reported_counts(run):
    reported_counts = {
        row.artifact: row.n_rows for row in run.tally if row.outcome == "loaded"
    }
    tables = {
        name: run.warehouse.table(artifact) for name, artifact in ARTIFACTS.items()
    }
    assert {
        name: table.read().count() for name, table in tables.items()
    } == reported_counts
    assert stored(run.warehouse, PLAYERS, "league_id") == [(1,), (3,)]
    assert stored(run.warehouse, PLAYER_TRACKING, "league_id") == [(1,)]


def test_only_written_data_is_marked_completed(run):
    marks_df = run.warehouse.manifest.read()
    assert collect_sorted_tuples(
        marks_df.filter("league_id < 3"), "domain", "mark_key"
    ) == [
        ("games", G1),
        ("lineups", f"leaguedashlineups:{SEASON}"),
        ("players", f"leaguedashplayerstats:{SEASON}"),
        ("players", f"leaguedashptstats:{SEASON}"),
        ("schedule", f"leaguegamefinder:{SEASON}"),
        ("teams", f"leaguedashteamstats:{SEASON}"),
    ]
    assert is_completed(marks_df, 1, "games", G1) and not is_completed(
        marks_df, 2, "games", G1
    )


def test_failures_are_quarantined_and_each_league_season_has_an_outcome(run):
    assert collect_sorted_tuples(
        run.warehouse.quarantine.read(), "league_id", "domain", "reason"
    ) == [
        (1, "games", "Missing"),
        (2, "schedule", "JSONDecodeError"),
        (3, "players", "Missing"),
    ]
    history_df = run.warehouse.runs.read().filter("run_id = 'first'")
    assert collect_sorted_tuples(
        history_df, "league_id", "outcome", "rows_written"
    ) == [
        (1, "success", 13),
        (2, "error", 0),
        (3, "error", 2),
    ]


def test_rerun_writes_no_new_data_files(run, landed):
    def list_data_files():
        tables = map(run.warehouse.table, ARTIFACTS.values())
        return {file for table in tables for file in table.read().inputFiles()}

    files_before = list_data_files()
    rerun = ingest(landed, run.warehouse)
    assert "loaded" not in {row.outcome for row in rerun.tally}
    assert list_data_files() == files_before


def test_overwrites_only_loaded_league_seasons_and_preserves_all_headers(
    spark, warehouse
):
    initial_responses = [
        team_stats(["TEAM_ID"], [league], [league], league_id=league)
        for league in (1, 2, 3)
    ]
    other_season = team_stats(["TEAM_ID"], [7], season="2024-25")
    ingest(
        payloads(spark, *initial_responses, other_season),
        warehouse,
        "teams",
        season=SEASON,
    )
    warehouse.manifest.overwrite(warehouse.manifest.read().limit(0))
    newer_responses = [
        team_stats(["Team_Id", "SEASON", "PACE"], ["1", "spring", "99.5"], second=1),
        team_stats(["TEAM_ID"], league_id=2, second=1),
        team_stats(["TEAM_ID"], [3, "too wide"], league_id=3, second=1),
    ]
    ingest(payloads(spark, *initial_responses, *newer_responses), warehouse, "teams")
    assert stored(warehouse, TEAMS, "team_id", "season", "pace") == [
        (1, "spring", "99.5"),
        (3, SEASON, None),
        (3, SEASON, None),
    ]


def test_restart_between_write_and_mark_does_not_duplicate_rows(spark, warehouse):
    # The game ID in the second box score's rows differs from the requested game ID.
    mismatched_box_score = make_box_score(G1, 7) | {"subject": G2}
    landed = payloads(
        spark, listing(G1, G2), *game(G1), mismatched_box_score, play_by_play(G2)
    )
    IngestRun.start(landed, warehouse, "games").write()
    assert warehouse.manifest.read().isEmpty()
    ingest(landed, warehouse, "games")
    assert stored(warehouse, BOX_SCORES, "game_id", "pts") == [
        (G1, 7),
        (G1, 10),
        (G1, 20),
    ]
    assert (
        stored(warehouse, EVENTS, "season", "game_id")
        == [(SEASON, G1)] * 3 + [(SEASON, G2)] * 3
    )


def test_failed_games_are_counted_by_reason_and_load_once_valid(spark, warehouse):
    responses = [
        *(listing(G1, G2, G3, G4), play_by_play(G1)),
        response(BOX, None, G1, http_status=None, error_class="Timeout"),
        *(response(BOX, "[]", G2), response(BOX, "{}", G3), make_box_score(G4, 1)),
    ]
    run = ingest(payloads(spark, *responses), warehouse, "games")
    counts_by_reason = {
        row.reason: row.n_pulls for row in run.tally if row.artifact == "games"
    }
    assert counts_by_reason == {
        "Timeout": 1,
        "TypeError": 1,
        "ValueError": 1,
        "Missing": 1,
    }
    assert not warehouse.table(BOX_SCORES).exists()
    ingest(
        payloads(spark, *responses, make_box_score(G1, 8, second=1)), warehouse, "games"
    )
    assert collect_sorted_tuples(warehouse.manifest.read(), "mark_key") == [(G1,)]
    assert collect_sorted_tuples(warehouse.quarantine.read(), "mark_key") == [
        (G2,),
        (G3,),
        (G4,),
    ]


def test_failed_write_does_not_update_manifest(spark, warehouse, tmp_path):
    (tmp_path / "warehouse").mkdir()
    (tmp_path / "warehouse" / "teams").write_text("a file where the table should be")
    with pytest.raises(Exception, match="teams"):
        ingest(payloads(spark, team_stats(["TEAM_ID"], [1])), warehouse, "teams")
    assert warehouse.manifest.read().isEmpty()
    assert collect_sorted_tuples(warehouse.runs.read(), "league_id", "outcome") == [
        (1, "error")
    ]
    assert collect_sorted_tuples(
        aggregate_worker_counters(warehouse.metric_events.read()), "label_text", "total"
    ) == [('{job="ingest_teams",outcome="error"}', 1)]


def test_unreadable_landing_zone_increments_error_counter(spark, warehouse, tmp_path):
    with pytest.raises(Exception, match="nowhere"):
        ingest(LandingZone(spark, f"{tmp_path}/nowhere", schemas.PAYLOADS), warehouse)
    assert collect_sorted_tuples(
        aggregate_worker_counters(warehouse.metric_events.read()), "label_text", "total"
    ) == [('{job="all",outcome="error"}', 1)]


def test_wide_responses_and_long_values_do_not_block_ingestion(spark, warehouse):
    headers = [f"H{number}" for number in range(10_001)]
    long_season = "x" * 300
    wide_body = make_envelope(result_set(headers, list(range(10_001))))
    landed = payloads(
        spark,
        *(
            team_stats(["TEAM_ID"], [1]),
            response("leaguedashteamstats", wide_body, league_id=2),
        ),
        team_stats(["SEASON"], [long_season], league_id=3),
        team_stats(["TEAM_ID"], [4], league_id=4, season=long_season),
        *(listing(G1, G2), *game(G1), response(BOX, wide_body, G2), play_by_play(G2)),
    )
    for job in ("teams", "games"):
        ingest(landed, warehouse, job)
    assert collect_sorted_tuples(warehouse.manifest.read(), "domain", "league_id") == [
        ("games", 1),
        ("games", 1),
        *(("teams", league) for league in (1, 2, 3, 4)),
    ]
    teams_df = warehouse.table(TEAMS).read()
    assert (
        collect_sorted_tuples(teams_df, "season")
        == [(SEASON,)] * 2 + [(long_season,)] * 2
    )
    expected = (
        [header.lower() for header in headers],
        [str(number) for number in range(10_001)],
    )
    for df in (teams_df, warehouse.table(BOX_SCORES).read()):
        assert collect_sorted_tuples(df, "other_headers", "other_cells")[-1] == expected


def test_incremental_ingest_skips_processed_files_and_completed_games(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, f"{tmp_path}/landing", schemas.PAYLOADS)
    first_batch = payloads(spark, listing(G1, G2), *game(G1))
    landing.deliver(first_batch.union(first_batch))
    ingest(landing, warehouse, "games")
    # Corrupt the processed files so that any run that rereads them fails.
    assert [file.write_text("junk") for file in (tmp_path / "landing").glob("*.json")]
    previously_staged = {
        file.name for file in (tmp_path / "warehouse/staged").rglob("*.parquet")
    }
    landing.deliver(payloads(spark, *game(G2)))
    run = ingest(landing, warehouse, "games", season=SEASON)
    loaded_files = collect_sorted_tuples(
        run.pulls.filter("outcome = 'loaded'"), "address.file"
    )
    assert len(loaded_files) == 2 and not previously_staged & {
        file.rpartition("/")[2] for (file,) in loaded_files
    }
    assert stored(warehouse, BOX_SCORES, "game_id") == [(G1,), (G1,), (G2,), (G2,)]


def test_backlog_commits_in_batches_and_resumes_after_restart(
    spark, warehouse, monkeypatch
):
    game_ids = [f"00225000{number}" for number in range(10, 22)]
    landed = payloads(
        spark,
        listing(*game_ids),
        *(payload for game_id in game_ids for payload in game(game_id)),
    )
    remaining_mark_calls = [IngestRun.mark]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            IngestRun, "mark", lambda batch: remaining_mark_calls.pop()(batch)
        )
        ingest(landed, warehouse, "games", rows_per_step=20)
    committed_keys = collect_sorted_tuples(warehouse.manifest.read(), "mark_key")
    skipped_df = (
        ingest(landed, warehouse, "games").game_report().filter("outcome = 'skipped'")
    )
    assert (
        0 < len(committed_keys) < len(game_ids)
        and collect_sorted_tuples(skipped_df, "game_id") == committed_keys
    )
    assert stored(warehouse, EVENTS, "game_id") == [
        (game_id,) for game_id in game_ids for _ in range(3)
    ]


def test_dashboard_refresh_preserves_other_seasons_and_tolerates_invalid_teams(
    spark, warehouse
):
    def make_player_stats(season):
        body = make_envelope(
            result_set(["PLAYER_ID", "TEAM_ID", "PTS"], [7, 1, 9], [7, 1, 5])
        )
        return response("leaguedashplayerstats", body, season=season)

    landed = payloads(
        spark,
        make_player_stats(SEASON),
        make_player_stats("2024-25"),
        team_stats(["TEAM_ID"], []),
    )
    for season in (SEASON, "2024-25", SEASON):
        dashboard_df = dashboard.refresh(landed, warehouse, season)
        assert collect_sorted_tuples(
            dashboard_df, "season", "pts", "team_name", "n_units"
        ) == [(season, 9, None, 0)]
    assert warehouse.manifest.read().count() == 2


def test_undeclared_column_values_are_preserved_as_strings(spark, warehouse):
    rows = ([1, 0.456], [2, True], [3, "n/a"], [4, None], [5, 7])
    ingest(payloads(spark, team_stats(["TEAM_ID", "PIE"], *rows)), warehouse, "teams")
    stored_values = [value for _, value in stored(warehouse, TEAMS, "team_id", "pie")]
    assert stored_values == ["0.456", "true", "n/a", None, "7"]


def test_reports_run_on_ingested_data(spark, folders, tmp_path):
    data = Dataset(spark, folders["tiny"])
    warehouse = Warehouse(spark, str(tmp_path), adopting=data)
    loaded_df = (
        ingest(data.payloads, warehouse).game_report().filter("outcome = 'loaded'")
    )
    audit_df = reconcile_box_scores(
        warehouse.box_scores, warehouse.team_games, warehouse.play_by_play
    )
    new_rows = audit_df.join(loaded_df, "game_id").collect()
    assert new_rows and all(row.players > 0 for row in new_rows)
    assert "ok" in {row.verdict for row in new_rows}


def test_lineup_and_tracking_reports_run_on_ingested_per_game_stats(spark, warehouse):
    def make_response(endpoint, subject="", **fields):
        fields = {"TEAM_ID": 1, "PLAYER_ID": 3, "GP": 10, "MIN": 4.5} | fields
        return response(
            endpoint, make_envelope(result_set([*fields], [*fields.values()])), subject
        )

    landed = payloads(
        spark,
        make_response("leaguedashteamstats", TEAM_NAME="Owls", STL="7.5"),
        make_response("leaguedashplayerstats", PLAYER_NAME="Ana"),
        make_response(
            "leaguedashptstats", "SpeedDistance", DIST_MILES=0.25, AVG_SPEED=4
        ),
        make_response(
            "leaguedashlineups", GROUP_ID="-1-2-3-4-5-", PTS=9.3, REB=2, FGM=1, FGA=4
        ),
    )
    ingest(landed, warehouse, "season_tables")
    assert stored(warehouse, TEAMS, "stl") == [(7.5,)]
    lineups_df = units.groups(warehouse.lineups, sizes=[5])
    assert collect_sorted_tuples(lineups_df, "min_played", "pts", "reb", "fg_pct") == [
        (45, 93, 20, 0.25)
    ]
    members_df = units.members(warehouse.lineups, warehouse.players).filter("on_roster")
    assert collect_sorted_tuples(members_df, "player_name") == [("Ana",)]
    speeds_df = tracking.compare_speed_year_over_year(warehouse.player_tracking)
    assert collect_sorted_tuples(speeds_df, "min_played", "avg_speed") == [(45, 4)]
    team_totals_df = tracking.aggregate_by_team(
        warehouse.player_tracking, warehouse.teams
    )
    assert collect_sorted_tuples(team_totals_df, "team_name", "dist_miles") == [
        ("Owls", 2.5)
    ]


def test_unknown_job_raises_value_error(spark, warehouse):
    with pytest.raises(ValueError, match="Unknown job"):
        ingest(payloads(spark), warehouse, "referees")
