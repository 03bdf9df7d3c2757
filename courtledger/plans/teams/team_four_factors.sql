WITH sides AS (
    SELECT game_id, season, team_id,
        coalesce(COLUMNS('^(pts|fgm|fga|fg3m|fta|oreb|dreb|tov)$'), 0) AS '\0'
    FROM regular_paired
)
SELECT a.season, a.team_id, count(*) AS gp,
    avg(a.pts) AS pts, sum(a.fgm + 0.5 * a.fg3m) / nullif(sum(a.fga), 0) AS efg_pct,
    sum(a.fta) / nullif(sum(a.fga), 0) AS fta_rate,
    sum(a.tov) / nullif(sum(a.fga + 0.44 * a.fta + a.tov), 0) AS tov_pct,
    sum(a.oreb) / nullif(sum(a.oreb + b.dreb), 0) AS oreb_pct,
    avg(b.pts) AS opp_pts, sum(b.fgm + 0.5 * b.fg3m) / nullif(sum(b.fga), 0) AS opp_efg_pct,
    sum(b.fta) / nullif(sum(b.fga), 0) AS opp_fta_rate,
    sum(b.tov) / nullif(sum(b.fga + 0.44 * b.fta + b.tov), 0) AS opp_tov_pct,
    sum(b.oreb) / nullif(sum(b.oreb + a.dreb), 0) AS opp_oreb_pct
FROM sides a JOIN sides b ON a.game_id = b.game_id AND a.team_id <> b.team_id
GROUP BY a.season, a.team_id
