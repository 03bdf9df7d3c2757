WITH shares AS (
    SELECT *,
        coalesce(
            sum(fga - oreb + tov + 0.44 * fta) OVER club * 5 * seconds
                / nullif(sum(seconds) OVER club, 0),
            0
        ) AS possessions
    FROM regular_played
    WINDOW club AS (PARTITION BY game_id, team_id)
),
modes AS (
    SELECT season, player_id, team_id, sum(pts) AS pts, sum(reb) AS reb, sum(ast) AS ast,
        sum(tov) AS tov,
        unnest(['Totals', 'PerGame', 'PerMinute', 'Per36', 'Per100Possessions']) AS per_mode,
        unnest([1, count(*), sum(seconds) / 60, sum(seconds) / 2160, sum(possessions) / 100])
            AS divisor
    FROM shares
    GROUP BY season, player_id, team_id
)
SELECT season, player_id, team_id, per_mode, pts / nullif(divisor, 0) AS pts,
    reb / nullif(divisor, 0) AS reb, ast / nullif(divisor, 0) AS ast,
    tov / nullif(divisor, 0) AS tov
FROM modes
