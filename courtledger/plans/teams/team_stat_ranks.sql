WITH clubs AS (
    SELECT season, team_id, count(*) AS gp,
        count(*) FILTER (wl = 'W') / nullif(count(*) FILTER (wl IN ('W', 'L')), 0) AS w_pct,
        coalesce(sum(pts), 0) / count(*) AS pts,
        coalesce(sum(plus_minus), 0) / count(*) AS plus_minus,
        coalesce(sum(fgm), 0) / nullif(sum(fga), 0) AS fg_pct
    FROM regular_lines
    GROUP BY season, team_id
)
SELECT *,
    if(w_pct IS NULL, NULL, rank() OVER (PARTITION BY season ORDER BY w_pct DESC)) AS w_pct_rank,
    rank() OVER (PARTITION BY season ORDER BY pts DESC) AS pts_rank,
    rank() OVER (PARTITION BY season ORDER BY plus_minus DESC) AS plus_minus_rank,
    if(fg_pct IS NULL, NULL, rank() OVER (PARTITION BY season ORDER BY fg_pct DESC)) AS fg_pct_rank
FROM clubs
