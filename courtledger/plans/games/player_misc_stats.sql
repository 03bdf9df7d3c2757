WITH regular AS (SELECT * FROM read_plays WHERE game_id LIKE '002%'),
following AS (
    SELECT *,
        lag((team_id, period_no)) OVER in_game IS DISTINCT FROM (team_id, period_no) AS begins,
        if(lag(period_no) OVER in_game = period_no, lag(eventnum) OVER in_game, NULL) AS earlier
    FROM regular
    WHERE kind IN (1, 2, 3, 5) AND team_id IS NOT NULL
    WINDOW in_game AS (PARTITION BY game_id ORDER BY eventnum)
),
placed AS (
    SELECT *, max(eventnum) FILTER (begins) OVER (PARTITION BY game_id ORDER BY eventnum) AS opening
    FROM following
),
credits AS (
    SELECT e.season, e.player1_id AS player_id, e.team_id, e.kind, e.points,
        origin.kind = 5 AS off_tov,
        EXISTS (
            FROM regular r
            WHERE r.game_id = e.game_id AND r.team_id = e.team_id AND r.kind = 4
                AND r.eventnum BETWEEN e.opening AND e.eventnum
        ) AS second_chance,
        origin.clock - e.clock BETWEEN 0 AND 7 AS fast_break,
        e.kind = 1 AND coalesce(
            try_cast(regexp_extract(e.homedescription, '(\d+)''', 1) AS DOUBLE),
            try_cast(regexp_extract(e.visitordescription, '(\d+)''', 1) AS DOUBLE)) <= 8 AS paint,
        e.kind = 2 AND e.player3_id IS NOT NULL AS blocked
    FROM placed e
    JOIN placed start ON start.game_id = e.game_id AND start.eventnum = e.opening
    LEFT JOIN regular origin ON origin.game_id = e.game_id AND origin.eventnum = start.earlier
    UNION ALL BY NAME
    SELECT season, player2_id AS player_id, player2_team_id AS team_id, kind, points
    FROM regular WHERE kind = 6
)
SELECT season, player_id, team_id, sum(points)::BIGINT AS pts,
    sum(if(off_tov, points, 0))::BIGINT AS pts_off_tov,
    sum(if(second_chance, points, 0))::BIGINT AS pts_2nd_chance,
    sum(if(fast_break, points, 0))::BIGINT AS pts_fast_break,
    sum(if(paint, points, 0))::BIGINT AS pts_paint,
    count(*) FILTER (blocked) AS blka, count(*) FILTER (kind = 6) AS pfd
FROM credits
WHERE player_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY season, player_id, team_id
