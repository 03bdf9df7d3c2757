WITH rested AS (
    SELECT *,
        game_date - lag(game_date) OVER (PARTITION BY team_id, season ORDER BY game_date, game_id)
            AS days_since
    FROM regular_lines
),
split AS (
    SELECT *,
        unnest(['Overall', 'Location', 'WinsLosses', 'Month', 'PrePostAllStar', 'DaysRest'])
            AS group_set,
        unnest([
            'Overall',
            location,
            CASE wl WHEN 'W' THEN 'Win' WHEN 'L' THEN 'Loss' END,
            strftime(game_date, '%Y-%m'),
            if(100 * month(game_date) + day(game_date) BETWEEN 216 AND 731, 'Post', 'Pre'),
            CASE days_since WHEN 0 THEN '0' WHEN 1 THEN '0' WHEN 2 THEN '1' WHEN 3 THEN '2'
                ELSE '3+' END
        ]) AS group_value
    FROM rested
)
SELECT season, team_id, group_set, group_value, count(*) AS gp, count(*) FILTER (wl = 'W') AS w,
    count(*) FILTER (wl = 'L') AS l, avg(coalesce(pts, 0)) AS pts,
    avg(coalesce(plus_minus, 0)) AS plus_minus,
    coalesce(sum(fgm), 0) / nullif(sum(fga), 0) AS fg_pct
FROM split
WHERE group_value IS NOT NULL
GROUP BY ALL
