SELECT nullif(season, '') AS season,
    lpad(nullif(game_id, ''), greatest(10, length(game_id))::INT, '0') AS game_id,
    team_id, player_id, nullif(player_name, '') AS player_name,
    nullif(start_position, '') AS start_position, nullif(dnp_comment, '') AS dnp_comment,
    nullif(min_played, '') AS min_played, reb, ast, pts, plus_minus
FROM box_scores
