SELECT season, player1_id AS player_id, team_id, count(DISTINCT game_id) AS gp,
    count(*) FILTER (kind = 1) / gp AS fgm, count(*) FILTER (kind <= 2) / gp AS fga,
    count(*) FILTER (points = 3) / gp AS fg3m, count(*) FILTER (points = 1) / gp AS ftm,
    count(*) FILTER (kind = 3) / gp AS fta, count(*) FILTER (kind = 4) / gp AS reb,
    count(*) FILTER (kind = 5) / gp AS tov, sum(points) / gp AS pts, pts AS pts_per_game,
    fgm / nullif(fga, 0) AS fg_pct
FROM clutch_plays SEMI JOIN (FROM regular_lines WHERE location = 'Road') USING (game_id, team_id)
WHERE period_no = 4 AND kind BETWEEN 1 AND 5 AND player1_id IS NOT NULL
GROUP BY season, player1_id, team_id
