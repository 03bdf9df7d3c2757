SELECT season, team_id,
    row_number() OVER (PARTITION BY season, team_id ORDER BY net DESC, minutes, unit_id)::INT
        AS place,
    unit_id AS group_id, minutes AS min_played, scored AS pts, net AS plus_minus,
    48 * net / minutes AS plus_minus_per_48
FROM (
    SELECT season, team_id, unit_id, round(sum(min_played), 6) AS minutes,
        coalesce(sum(pts), 0)::BIGINT AS scored, coalesce(sum(plus_minus), 0)::BIGINT AS net
    FROM full_units GROUP BY ALL
)
WHERE minutes >= 20
QUALIFY place <= 3
