SELECT c.game_id, eventnum, period_no, clock AS seconds_left, margin_before,
    player1_id AS player_id, c.team_id, points, pts AS game_pts,
    pts / nullif(2 * (fga + 0.44 * fta), 0) AS game_ts_pct
FROM clutch_plays c LEFT JOIN box_lines b ON b.game_id = c.game_id AND b.player_id = c.player1_id
WHERE kind IN (1, 2)
