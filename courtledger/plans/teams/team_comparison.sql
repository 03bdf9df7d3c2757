WITH clubs AS (
    SELECT season, team_id, teams.league_id, avg(coalesce(pts, 0)) AS pts,
        avg(coalesce(reb, 0)) AS reb, avg((wl = 'W')::INT) FILTER (wl IN ('W', 'L')) AS w_pct
    FROM regular_lines JOIN teams USING (team_id)
    GROUP BY ALL
)
SELECT a.season, a.team_id AS team_a, b.team_id AS team_b, a.league_id, a.pts AS pts_a,
    b.pts AS pts_b, a.reb AS reb_a, b.reb AS reb_b, a.w_pct AS w_pct_a, b.w_pct AS w_pct_b,
    count(g.game_id) AS meetings, count(*) FILTER (g.wl = 'W') AS wins_a,
    count(*) FILTER (g.opp.wl = 'W') AS wins_b
FROM clubs a
JOIN clubs b ON a.season = b.season AND a.league_id = b.league_id AND a.team_id < b.team_id
LEFT JOIN regular_paired g ON g.team_id = a.team_id AND g.opp.team_id = b.team_id
    AND g.season = a.season AND g.opp.season = a.season
GROUP BY ALL
