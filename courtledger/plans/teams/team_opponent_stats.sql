SELECT season, team_id, count(*) AS gp,
    avg(coalesce(opp.pts, 0)) AS pts, avg(coalesce(opp.reb, 0)) AS reb,
    avg(coalesce(opp.ast, 0)) AS ast, avg(coalesce(opp.stl, 0)) AS stl,
    avg(coalesce(opp.blk, 0)) AS blk, avg(coalesce(opp.tov, 0)) AS tov,
    avg(coalesce(opp.plus_minus, 0)) AS plus_minus,
    coalesce(sum(opp.fgm), 0) / nullif(sum(opp.fga), 0) AS fg_pct,
    coalesce(sum(opp.fg3m), 0) / nullif(sum(opp.fg3a), 0) AS fg3_pct,
    coalesce(sum(opp.ftm), 0) / nullif(sum(opp.fta), 0) AS ft_pct
FROM regular_paired
GROUP BY season, team_id
