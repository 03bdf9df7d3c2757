WITH shares AS (
    SELECT *, fga + 0.44 * fta + tov AS used,
        5 * seconds / nullif(sum(seconds) OVER (PARTITION BY game_id, team_id), 0) AS floor_share
    FROM played
)
SELECT game_id, player_id, team_id, (fgm + 0.5 * fg3m) / nullif(fga, 0) AS efg_pct,
    pts / nullif(2 * (fga + 0.44 * fta), 0) AS ts_pct, ast / nullif(tov, 0) AS ast_tov,
    used / nullif(floor_share * sum(used) OVER (PARTITION BY game_id, team_id), 0) AS usg_pct,
    reb / nullif(floor_share * sum(reb) OVER (PARTITION BY game_id), 0) AS reb_pct
FROM shares
