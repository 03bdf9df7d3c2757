WITH starters AS (
    SELECT game_id, NULL AS eventnum, team_id, player_id FROM box_lines WHERE started
),
units AS (
    SELECT game_id, eventnum, team_id,
        '-' || string_agg(player_id, '-' ORDER BY player_id) || '-' AS group_id
    FROM (FROM on_court UNION ALL FROM starters) SEMI JOIN starters USING (game_id, team_id)
    GROUP BY ALL
    HAVING count(*) = 5
),
timed AS (
    SELECT *, max(eventnum) OVER earlier AS previous_eventnum,
        coalesce(elapsed - greatest(coalesce(max(elapsed) OVER earlier, 0), 0), 0) AS advance
    FROM read_plays
    WINDOW earlier AS (
        PARTITION BY game_id ORDER BY eventnum ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT u.game_id, u.team_id, group_id, sum(greatest(advance, 0))::BIGINT AS seconds,
    sum(if(e.team_id = u.team_id, points, 0))::BIGINT AS pts_for,
    sum(if(e.team_id <> u.team_id, points, 0))::BIGINT AS pts_against,
    pts_for - pts_against AS plus_minus
FROM timed e
JOIN units u ON u.game_id = e.game_id AND u.eventnum IS NOT DISTINCT FROM e.previous_eventnum
GROUP BY u.game_id, u.team_id, group_id
