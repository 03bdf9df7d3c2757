SELECT season, player_id, team_id, count(*) AS gp, count(*) FILTER (wl = 'W') AS w,
    count(*) FILTER (wl = 'L') AS l, avg(seconds) / 60 AS min_played, avg(pts) AS pts,
    avg(reb) AS reb, avg(ast) AS ast, avg(stl) AS stl, avg(blk) AS blk, avg(tov) AS tov,
    avg(plus_minus) AS plus_minus, sum(fgm) / nullif(sum(fga), 0) AS fg_pct,
    sum(fg3m) / nullif(sum(fg3a), 0) AS fg3_pct, sum(ftm) / nullif(sum(fta), 0) AS ft_pct,
    count(*) FILTER (doubles >= 2) AS dd2, count(*) FILTER (doubles >= 3) AS td3
FROM (
    SELECT *, len([n FOR n IN [pts, reb, ast, stl, blk] IF n >= 10]) AS doubles FROM regular_played
)
LEFT JOIN (SELECT game_id, team_id, wl FROM club_lines) USING (game_id, team_id)
GROUP BY ALL
