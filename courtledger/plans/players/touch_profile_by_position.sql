WITH handlers AS (
    SELECT season, coalesce(player_position, 'Unknown') AS player_position, player_id, t.touches,
        p.passes_made, coalesce(t.elbow_touches, 0) AS elbows,
        coalesce(t.elbow_touch_pts, 0) AS elbow_pts
    FROM roster
    JOIN tracked t USING (player_id, season, team_id)
    JOIN tracked p USING (player_id, season, team_id)
    WHERE t.pt_measure_type = 'Possessions' AND p.pt_measure_type = 'Passing'
        AND t.touches IS NOT NULL AND p.passes_made IS NOT NULL
)
SELECT season, player_position, count(*) AS n_rows,
    sum(touches) / nullif(sum(passes_made), 0) AS touches_per_pass,
    sum(elbow_pts) / nullif(sum(elbows), 0) AS pts_per_elbow_touch,
    first(player_id ORDER BY elbow_pts / nullif(elbows, 0) DESC, player_id) FILTER (elbows >= 10)
        AS best_player_id
FROM handlers
GROUP BY ALL
