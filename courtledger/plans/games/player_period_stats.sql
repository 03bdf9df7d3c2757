WITH credits AS (
    SELECT game_id, season, period_no, player1_id AS player_id, team_id AS named, kind, points,
        'own' AS credit
    FROM read_plays WHERE kind BETWEEN 1 AND 6
    UNION ALL
    SELECT game_id, season, period_no, if(kind = 2, player3_id, player2_id),
        if(kind = 2, NULL, player2_team_id), NULL, 0,
        CASE kind WHEN 1 THEN 'ast' WHEN 2 THEN 'blk' ELSE 'stl' END
    FROM read_plays WHERE kind IN (1, 2, 5)
)
SELECT credits.season, period_no, player_id, coalesce(named, box_lines.team_id) AS team_id,
    count(*) FILTER (kind = 1) AS fgm, count(*) FILTER (kind IN (1, 2)) AS fga,
    count(*) FILTER (points = 3) AS fg3m, count(*) FILTER (points = 1) AS ftm,
    count(*) FILTER (kind = 3) AS fta, count(*) FILTER (kind = 4) AS reb,
    count(*) FILTER (credit = 'ast') AS ast, count(*) FILTER (credit = 'stl') AS stl,
    count(*) FILTER (credit = 'blk') AS blk, count(*) FILTER (kind = 5) AS tov,
    count(*) FILTER (kind = 6) AS pf, sum(points)::BIGINT AS pts
FROM credits LEFT JOIN box_lines USING (game_id, player_id)
WHERE player_id IS NOT NULL AND period_no >= 1 AND game_id LIKE '002%'
GROUP BY ALL
