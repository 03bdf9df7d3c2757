WITH chosen AS (FROM read_plays WHERE period_no BETWEEN 2 AND 4 AND elapsed BETWEEN 1080 AND 2520),
credits (game_id, player_id, credit, points) AS (
    SELECT game_id, player1_id, ['made', 'missed', 'free', 'reb', 'tov', 'pf'][kind], points
    FROM chosen WHERE kind BETWEEN 1 AND 6
    UNION ALL SELECT game_id, player2_id, 'ast', 0 FROM chosen WHERE kind = 1
    UNION ALL SELECT game_id, player2_id, 'stl', 0 FROM chosen WHERE kind = 5
    UNION ALL SELECT game_id, player3_id, 'blk', 0 FROM chosen WHERE kind = 2
)
SELECT game_id, player_id, count(*) FILTER (credit = 'made') AS fgm,
    count(*) FILTER (credit IN ('made', 'missed')) AS fga, count(*) FILTER (points = 3) AS fg3m,
    count(*) FILTER (credit = 'free' AND points = 1) AS ftm,
    count(*) FILTER (credit = 'free') AS fta, count(*) FILTER (credit = 'reb') AS reb,
    count(*) FILTER (credit = 'ast') AS ast, count(*) FILTER (credit = 'stl') AS stl,
    count(*) FILTER (credit = 'blk') AS blk, count(*) FILTER (credit = 'tov') AS tov,
    count(*) FILTER (credit = 'pf') AS pf, sum(points)::BIGINT AS pts
FROM credits
WHERE player_id IS NOT NULL
GROUP BY ALL
