WITH series AS (
    SELECT game_id, team_id, season, game_date, opp.team_id AS opponent_id,
        count(*) OVER so_far AS meeting_no,
        count(*) FILTER (wl = 'W') OVER so_far AS w, count(*) FILTER (wl = 'L') OVER so_far AS l
    FROM regular_paired
    WINDOW so_far AS (PARTITION BY season, team_id, opp.team_id ORDER BY game_date, game_id)
)
SELECT *, CASE WHEN w > l THEN team_id WHEN l > w THEN opponent_id END AS leader_id
FROM series
