SELECT season, player1_id AS player_id, team_id, count(DISTINCT game_id) AS gp,
    count(*) FILTER (kind = 1) AS fgm, count(*) FILTER (kind <= 2) AS fga,
    count(*) FILTER (points = 3) AS fg3m, count(*) FILTER (kind = 3 AND points = 1) AS ftm,
    count(*) FILTER (kind = 3) AS fta, count(*) FILTER (kind = 4) AS reb,
    count(*) FILTER (kind = 5) AS tov, sum(points)::BIGINT AS pts, pts / gp AS pts_per_game,
    fgm / nullif(fga, 0) AS fg_pct
FROM clutch_plays
WHERE game_id LIKE '002%' AND kind BETWEEN 1 AND 5
    AND player1_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY season, player1_id, team_id
