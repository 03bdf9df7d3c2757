SELECT *, rank() OVER (PARTITION BY season ORDER BY pts DESC) AS pts_rank,
    rank() OVER (PARTITION BY season ORDER BY reb DESC) AS reb_rank,
    rank() OVER (PARTITION BY season ORDER BY ast DESC) AS ast_rank,
    if(fg_pct IS NULL, NULL, rank() OVER (PARTITION BY season ORDER BY fg_pct DESC NULLS LAST))
        AS fg_pct_rank
FROM (
    SELECT season, player_id, team_id, count(*) AS gp, sum(pts) / count(*) AS pts,
        sum(reb) / count(*) AS reb, sum(ast) / count(*) AS ast,
        sum(fgm) / nullif(sum(fga), 0) AS fg_pct
    FROM regular_played
    GROUP BY ALL
)
