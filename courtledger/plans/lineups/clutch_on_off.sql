WITH seen AS (
    SELECT b.season, b.team_id, b.player_id, b.game_id, points, c.team_id = b.team_id AS is_own,
        o.player_id IS NOT NULL AS is_on
    FROM box_lines b
    JOIN clutch_plays c ON c.game_id = b.game_id AND c.team_id IS NOT NULL AND points > 0
    LEFT JOIN on_court o ON o.game_id = c.game_id AND o.eventnum = c.eventnum
        AND o.team_id = b.team_id AND o.player_id = b.player_id
    WHERE b.game_id LIKE '002%'
)
SELECT season, team_id, player_id, count(DISTINCT game_id) AS gp,
    sum(if(is_on AND is_own, points, 0))::BIGINT AS on_pts_for,
    sum(if(is_on AND NOT is_own, points, 0))::BIGINT AS on_pts_against,
    sum(if(NOT is_on AND is_own, points, 0))::BIGINT AS off_pts_for,
    sum(if(NOT is_on AND NOT is_own, points, 0))::BIGINT AS off_pts_against
FROM seen
GROUP BY ALL
