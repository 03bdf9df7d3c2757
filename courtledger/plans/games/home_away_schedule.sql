WITH sides AS (FROM club_lines QUALIFY count(*) OVER (PARTITION BY game_id, location) = 1)
SELECT g.game_id, g.league_id, g.season, g.game_date, h.team_id AS home_team_id,
    a.team_id AS away_team_id, h.pts AS home_pts, a.pts AS away_pts,
    count(*) OVER (PARTITION BY g.game_id) AS n_rows
FROM club_lines g
LEFT JOIN sides h ON h.game_id = g.game_id AND h.location = 'Home'
LEFT JOIN sides a ON a.game_id = g.game_id AND a.location = 'Road'
QUALIFY g.team_id = min(g.team_id) OVER (PARTITION BY g.game_id)
