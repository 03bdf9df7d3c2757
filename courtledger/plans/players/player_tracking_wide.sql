SELECT player_id, season, team_id, player_name, player_position, s.dist_miles, s.avg_speed,
    t.touches, t.time_of_poss, t.elbow_touches, p.passes_made, p.passes_received,
    list_count([s.pt_measure_type, t.pt_measure_type, p.pt_measure_type])::INT AS measure_types
FROM roster
LEFT JOIN (FROM tracked WHERE pt_measure_type = 'SpeedDistance') s
    USING (player_id, season, team_id)
LEFT JOIN (FROM tracked WHERE pt_measure_type = 'Possessions') t USING (player_id, season, team_id)
LEFT JOIN (FROM tracked WHERE pt_measure_type = 'Passing') p USING (player_id, season, team_id)
