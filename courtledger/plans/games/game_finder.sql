SELECT search_name, game_id, g.team_id, season, game_date, matchup, pts, plus_minus,
    opp.team_id AS opponent_id, opp.pts AS opponent_pts
FROM regular_paired g
LEFT JOIN teams club ON club.team_id = g.team_id
LEFT JOIN teams rival ON rival.team_id = opp.team_id,
    unnest(['road_wins_vs_east', 'december_home_vs_canyon', 'losses_in_own_division'])
        searches (search_name)
WHERE CASE search_name
    WHEN 'road_wins_vs_east' THEN location = 'Road' AND wl = 'W' AND rival.conference = 'East'
        AND game_date BETWEEN '2022-11-01' AND '2026-02-28'
    WHEN 'december_home_vs_canyon' THEN location = 'Home' AND month(game_date) = 12
        AND rival.division = 'Canyon'
    ELSE wl = 'L' AND club.league_id = rival.league_id AND club.division = rival.division
END
