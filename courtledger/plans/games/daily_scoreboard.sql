WITH records AS (
    SELECT season, team_id, count(*) FILTER (wl = 'W') AS w, count(*) FILTER (wl = 'L') AS l
    FROM regular_lines WHERE game_date <= '2025-12-25' GROUP BY ALL
)
SELECT g.game_id, g.team_id, g.league_id, team_name, g.matchup, g.wl, g.pts,
    p.opp.team_id AS opponent_id, p.opp.pts AS opponent_pts, coalesce(w, 0) AS w,
    coalesce(l, 0) AS l, m.game_id AS last_meeting_id, m.game_date AS last_meeting_date
FROM club_lines g
LEFT JOIN teams t ON t.team_id = g.team_id
LEFT JOIN records r ON r.team_id = g.team_id AND r.season = g.season
LEFT JOIN paired p ON p.game_id = g.game_id AND p.team_id = g.team_id
LEFT JOIN paired m
    ON m.team_id = g.team_id AND m.opp.team_id = p.opp.team_id AND m.game_date < g.game_date
WHERE g.game_date = '2025-12-25'
QUALIFY row_number() OVER (
    PARTITION BY g.game_id, g.team_id ORDER BY m.game_date DESC, m.game_id DESC
) = 1
