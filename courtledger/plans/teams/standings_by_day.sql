WITH records AS (
    SELECT d.league_id, d.season, d.game_date AS standings_date, t.team_id, t.conference,
        count(*) FILTER (g.wl = 'W') AS w, count(*) FILTER (g.wl = 'L') AS l,
        coalesce(w / nullif(w + l, 0), 0) AS w_pct
    FROM (SELECT DISTINCT league_id, season, game_date FROM regular_lines) d
    JOIN teams t ON t.league_id = d.league_id AND t.conference IS NOT NULL
    LEFT JOIN regular_lines g
        ON g.team_id = t.team_id AND g.season = d.season AND g.game_date <= d.game_date
    GROUP BY d.league_id, d.season, d.game_date, t.team_id, t.conference
)
SELECT *, rank() OVER (conference_day ORDER BY w_pct DESC)::INT AS conference_rank,
    (max(w - l) OVER conference_day - (w - l)) / 2 AS games_back
FROM records
WINDOW conference_day AS (PARTITION BY league_id, season, standings_date, conference)
