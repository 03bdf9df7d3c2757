WITH timed AS (FROM full_units WHERE min_played > 0),
seen AS (
    SELECT *, list_contains(members, player_id) AS is_on, coalesce(plus_minus, 0) AS net
    FROM (SELECT DISTINCT season, team_id, unnest(members) AS player_id FROM timed)
    JOIN timed USING (season, team_id)
)
SELECT season, team_id, player_id, sum(if(is_on, min_played, 0)) AS on_minutes,
    sum(if(is_on, net, 0))::BIGINT AS on_plus_minus, 48 * on_plus_minus / on_minutes AS on_per_48,
    sum(if(is_on, 0, min_played)) AS off_minutes, sum(if(is_on, 0, net))::BIGINT AS off_plus_minus,
    48 * off_plus_minus / nullif(off_minutes, 0) AS off_per_48
FROM seen
GROUP BY season, team_id, player_id
