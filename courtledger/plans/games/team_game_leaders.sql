SELECT game_id, team_id,
    first(player_id ORDER BY pts DESC, player_id) FILTER (pts IS NOT NULL) AS scorer_id,
    first(trim(player_name, ' ') ORDER BY pts DESC, player_id) FILTER (pts IS NOT NULL)
        AS scorer_name,
    max(pts) AS scorer_pts,
    first(player_id ORDER BY reb DESC, player_id) FILTER (reb IS NOT NULL) AS rebounder_id,
    max(reb) AS rebounder_reb,
    first(player_id ORDER BY ast DESC, player_id) FILTER (ast IS NOT NULL) AS passer_id,
    max(ast) AS passer_ast
FROM box_lines
WHERE seconds IS NOT NULL
GROUP BY game_id, team_id
