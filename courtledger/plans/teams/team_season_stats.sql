SELECT season, team_id, team_name, count(*) AS gp, count(*) FILTER (wl = 'W') AS w,
    count(*) FILTER (wl = 'L') AS l, w / nullif(w + l, 0) AS w_pct,
    avg(coalesce(pts, 0)) AS pts, avg(coalesce(reb, 0)) AS reb, avg(coalesce(ast, 0)) AS ast,
    avg(coalesce(stl, 0)) AS stl, avg(coalesce(blk, 0)) AS blk, avg(coalesce(tov, 0)) AS tov,
    avg(coalesce(plus_minus, 0)) AS plus_minus,
    coalesce(sum(fgm), 0) / nullif(sum(fga), 0) AS fg_pct,
    coalesce(sum(fg3m), 0) / nullif(sum(fg3a), 0) AS fg3_pct,
    coalesce(sum(ftm), 0) / nullif(sum(fta), 0) AS ft_pct
FROM regular_lines LEFT JOIN teams USING (team_id)
GROUP BY season, team_id, team_name
