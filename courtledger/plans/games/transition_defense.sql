WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY eventnum) AS n FROM read_plays
),
given AS (
    SELECT *, team_id AS giver, 'steal' AS origin
    FROM numbered WHERE kind = 5 AND player2_id IS NOT NULL AND team_id IS NOT NULL
    UNION ALL
    SELECT r.*, miss.team_id, 'rebound'
    FROM numbered miss JOIN numbered r ON r.game_id = miss.game_id AND r.n = miss.n + 1
    WHERE miss.kind = 2 AND r.kind = 4 AND r.team_id <> miss.team_id
)
SELECT c.season, giver AS team_id, origin, count(*) AS chances, count(shot.n) AS breaks,
    coalesce(sum(shot.points), 0)::BIGINT AS break_points,
    break_points / chances AS points_per_chance
FROM given c
LEFT JOIN numbered shot ON shot.game_id = c.game_id AND shot.n = c.n + 1 AND shot.kind IN (1, 2)
    AND shot.team_id <> giver AND shot.period_no = c.period_no
    AND c.clock - shot.clock BETWEEN 0 AND 7
GROUP BY c.season, giver, origin
