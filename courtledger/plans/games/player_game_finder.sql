SELECT b.game_id, b.player_id, b.player_name, b.season, b.team_id, c.game_date, c.matchup, c.wl,
    b.seconds / 60 AS min_played, b.pts, b.reb, b.ast, b.plus_minus
FROM box_lines b JOIN regular_lines c USING (game_id, team_id)
WHERE b.seconds IS NOT NULL AND NOT b.started AND b.pts >= 15 AND c.wl = 'W'
