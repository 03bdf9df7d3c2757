SELECT season, team_id, group_id, player_id, list_position(members, player_id) AS member_no,
    len(members)::INT AS n_members, player_name, player_position,
    coalesce(listed, false) AS on_roster, min_played, plus_minus
FROM (SELECT *, unnest(members) AS player_id FROM spelled_units)
LEFT JOIN (SELECT *, true AS listed FROM roster) USING (player_id, season, team_id)
