WITH games AS (
    SELECT season, team_id, opp.team_id AS opponent_id, wl,
        coalesce(pts, 0) - coalesce(opp.pts, 0) AS margin,
        coalesce(fga, 0) - coalesce(oreb, 0) + coalesce(tov, 0) + 0.44 * coalesce(fta, 0)
            AS possessions
    FROM regular_paired
    WHERE (wl = 'W' AND opp.wl = 'L' OR wl = 'L' AND opp.wl = 'W') AND season = opp.season
),
clubs AS (
    SELECT season, team_id, count(*) AS gp, count(*) FILTER (wl = 'W') / count(*) AS w_pct,
        100 * sum(margin) / if(sum(possessions) > 0, sum(possessions), NULL) AS net_rating
    FROM games GROUP BY ALL
)
SELECT c.*, avg(o.w_pct) AS opp_w_pct, avg(o.net_rating) AS opp_net_rating
FROM games g
JOIN clubs c ON c.season = g.season AND c.team_id = g.team_id
JOIN clubs o ON o.season = g.season AND o.team_id = g.opponent_id
GROUP BY ALL
