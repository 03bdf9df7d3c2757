SELECT b.player_id, b.game_id, b.season, b.team_id,
    row_number() OVER (PARTITION BY b.player_id, b.season ORDER BY game_date, b.game_id)::INT
        AS game_no,
    game_date, matchup, wl, team_abbreviation, r.player_name, player_position,
    seconds / 60 AS min_played, b.pts, b.reb, b.ast, b.plus_minus,
    b.fgm / nullif(b.fga, 0) AS fg_pct
FROM box_lines b
JOIN regular_lines g ON b.game_id = g.game_id AND b.team_id = g.team_id
LEFT JOIN teams t ON b.team_id = t.team_id
LEFT JOIN roster r ON b.player_id = r.player_id AND b.season = r.season AND b.team_id = r.team_id
WHERE seconds IS NOT NULL
