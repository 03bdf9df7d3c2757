WITH sums AS (
    SELECT season, team_id, unit_id AS group_id, round(sum(min_played), 6) AS minutes,
        coalesce(sum(COLUMNS('^(gp|pts|reb|ast|tov|fga|fta|oreb)$')), 0)::BIGINT AS '\0'
    FROM full_units
    GROUP BY season, team_id, unit_id
),
modes AS (
    SELECT *,
        unnest(['Totals', 'PerGame', 'PerMinute', 'Per36', 'Per100Possessions']) AS per_mode,
        nullif(unnest([
            1, gp, minutes, minutes / 36, greatest(fga - oreb + tov + 0.44 * fta, 0) / 100
        ]), 0) AS divisor
    FROM sums
)
SELECT season, team_id, group_id, per_mode, pts / divisor AS pts, reb / divisor AS reb,
    ast / divisor AS ast, tov / divisor AS tov
FROM modes
