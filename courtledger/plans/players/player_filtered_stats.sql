WITH chosen AS (
    SELECT p.game_id, p.team_id, p.wl
    FROM regular_paired p JOIN teams rival ON rival.team_id = p.opp.team_id
    WHERE p.location = 'Road' AND rival.conference = 'East'
    QUALIFY row_number() OVER (
        PARTITION BY p.season, p.team_id ORDER BY p.game_date DESC, p.game_id DESC) <= 3
),
lines AS (
    SELECT b.*, wl, len([stat FOR stat IN [pts, reb, ast, stl, blk] IF stat >= 10]) AS doubles
    FROM regular_played b
    JOIN chosen USING (game_id, team_id)
    JOIN roster USING (season, player_id, team_id)
    WHERE player_position = 'G'
)
SELECT season, player_id, team_id, count(*) AS gp,
    count(*) FILTER (wl = 'W') AS w, count(*) FILTER (wl = 'L') AS l,
    avg(seconds) / 60 AS min_played, avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast,
    avg(stl) AS stl, avg(blk) AS blk, avg(tov) AS tov, avg(plus_minus) AS plus_minus,
    sum(fgm) / nullif(sum(fga), 0) AS fg_pct, sum(fg3m) / nullif(sum(fg3a), 0) AS fg3_pct,
    sum(ftm) / nullif(sum(fta), 0) AS ft_pct,
    count(*) FILTER (doubles >= 2) AS dd2, count(*) FILTER (doubles >= 3) AS td3
FROM lines
GROUP BY season, player_id, team_id
