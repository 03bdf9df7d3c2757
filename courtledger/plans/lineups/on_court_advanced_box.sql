WITH marked AS (
    SELECT *,
        coalesce(team_id = last_value(if(kind IN (1, 2, 3), [team_id], NULL) IGNORE NULLS) OVER (
            PARTITION BY game_id ORDER BY eventnum ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )[1], false) AS offensive
    FROM read_plays
),
seen AS (
    SELECT e.* EXCLUDE (team_id), c.team_id, c.player_id, e.team_id = c.team_id AS own,
        player1_id IS NOT DISTINCT FROM c.player_id AS acted
    FROM marked e JOIN on_court c USING (game_id, eventnum)
    WHERE kind BETWEEN 1 AND 5 AND e.team_id IS NOT NULL AND period_no BETWEEN 2 AND 4
        AND EXISTS (FROM box_lines b WHERE started AND b.game_id = c.game_id AND b.team_id = c.team_id)
)
SELECT game_id, team_id, player_id,
    sum(CASE kind WHEN 3 THEN 0.44 WHEN 4 THEN -offensive::INT ELSE 1 END)::DOUBLE / 2 AS poss,
    if(poss > 0, 100 * sum(if(own, points, 0)) / poss, NULL) AS off_rating,
    if(poss > 0, 100 * sum(if(own, 0, points)) / poss, NULL) AS def_rating,
    off_rating - def_rating AS net_rating,
    avg(coalesce(player2_id = player_id, false)::INT) FILTER (kind = 1 AND own AND NOT acted)
        AS ast_pct,
    avg(acted::INT) FILTER (kind = 4 AND own = offensive) AS oreb_pct,
    avg(acted::INT) FILTER (kind = 4 AND own <> offensive) AS dreb_pct
FROM seen
GROUP BY game_id, team_id, player_id
