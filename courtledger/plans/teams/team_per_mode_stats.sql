WITH sums AS (
    SELECT season, team_id, count(*) AS gp,
        coalesce(sum(COLUMNS('^(min_played|pts|reb|ast|tov|fga|fta|oreb)$')), 0)::BIGINT AS '\0'
    FROM regular_lines
    GROUP BY season, team_id
),
modes AS (
    SELECT *,
        unnest(['Totals', 'PerGame', 'PerMinute', 'Per36', 'Per100Possessions']) AS per_mode,
        unnest([1, gp, min_played / 5, min_played / 5 / 36, (fga - oreb + tov + 0.44 * fta) / 100])
            AS divisor
    FROM sums
)
SELECT season, team_id, per_mode, pts / nullif(divisor, 0) AS pts, reb / nullif(divisor, 0) AS reb,
    ast / nullif(divisor, 0) AS ast, tov / nullif(divisor, 0) AS tov
FROM modes
