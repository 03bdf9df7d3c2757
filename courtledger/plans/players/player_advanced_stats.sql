WITH lines AS (
    SELECT *, 5 * seconds / nullif(sum(seconds) OVER club, 0) AS share,
        sum(fga + 0.44 * fta + tov) OVER club AS team_plays, sum(fgm) OVER club AS team_fgm,
        sum(reb) OVER (PARTITION BY game_id) AS game_reb
    FROM regular_played
    WINDOW club AS (PARTITION BY game_id, team_id)
)
SELECT season, player_id, team_id, count(*) AS gp, sum(seconds) / 60 AS min_played,
    sum(fgm + 0.5 * fg3m) / nullif(sum(fga), 0) AS efg_pct,
    sum(pts) / nullif(2 * sum(fga + 0.44 * fta), 0) AS ts_pct,
    sum(ast) / nullif(sum(tov), 0) AS ast_tov,
    sum(fga + 0.44 * fta + tov) / nullif(sum(share * team_plays), 0) AS usg_pct,
    sum(ast) / nullif(greatest(round(sum(share * team_fgm) - sum(fgm), 12), 0), 0) AS ast_pct,
    sum(reb) / nullif(sum(share * game_reb), 0) AS reb_pct,
    3 * sum(fg3m) / nullif(sum(pts), 0) AS pct_pts_3pt,
    sum(ftm) / nullif(sum(pts), 0) AS pct_pts_ft
FROM lines
GROUP BY season, player_id, team_id
