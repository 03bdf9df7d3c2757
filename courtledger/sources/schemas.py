"""Explicit schemas for the input tables. Schema inference is never used."""

COUNTED_STATS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
    "pts",
)
STATS = (*COUNTED_STATS, "plus_minus")
STAT_COLUMNS = ", ".join(f"{stat} int" for stat in STATS)

PAYLOADS = """
    payload_id bigint, request_id bigint, attempt int, league_id bigint, season string,
    endpoint string, subject string, received_at timestamp, http_status int, error_class string,
    body string"""

CHECKPOINT_FILES = "file_id bigint, league_id bigint, saved_at timestamp, body string"

TEAMS = """
    team_id bigint, league_id bigint, team_abbreviation string, team_city string,
    team_name string, conference string, division string"""

PLAYERS = """
    player_id bigint, season string, team_id bigint, player_name string, player_position string,
    age double, off_rating double, def_rating double"""

PLAYER_BIOS = """
    player_id bigint, season string, height_inches int, weight_lbs int, college string,
    country string, draft_year int, draft_pick int, experience int"""

PLAYOFF_GAMES = "game_id string, league_id bigint, season string, playoff_round int"

PLAYER_TRACKING = """
    player_id bigint, season string, team_id bigint, pt_measure_type string, gp int,
    min_played double, dist_miles double, dist_miles_off double, dist_miles_def double,
    avg_speed double, touches int, time_of_poss double, elbow_touches int, elbow_touch_pts int,
    passes_made int, passes_received int"""

LINEUPS = """
    group_id string, season string, team_id bigint, gp int, min_played double, fgm int, fga int,
    fg3m int, ftm int, fta int, oreb int, reb int, ast int, tov int, pts int, plus_minus int"""

TEAM_GAMES = f"""
    game_id string, league_id bigint, season string, season_id string, team_id bigint,
    game_date date, matchup string, wl string, min_played int, {STAT_COLUMNS}"""

BOX_SCORES = f"""
    season string, game_id string, team_id bigint, player_id bigint, player_name string,
    start_position string, dnp_comment string, min_played string, {STAT_COLUMNS}"""

PLAY_BY_PLAY = """
    season string, game_id string, eventnum int, eventmsgtype int, eventmsgactiontype int,
    period_no int, pctimestring string, homedescription string, neutraldescription string,
    visitordescription string, score string, scoremargin string, player1_id bigint,
    player1_team_id bigint, player2_id bigint, player2_team_id bigint, player3_id bigint"""

RUN_LOGS = "log_id bigint, line_no bigint, league_id bigint, log_line string"

METRIC_EVENTS = """
    event_id bigint, worker string, emitted_at timestamp, received_at timestamp, kind string,
    metric string, labels array<struct<label_name: string, label_value: string>>, amount double"""

METRIC_SAMPLES = """
    worker string, metric string, endpoint string, reason string, job string, artifact string,
    outcome string, scraped_at timestamp, reading double"""
