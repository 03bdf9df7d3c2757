SELECT season, coalesce(player_position, 'Unknown') AS player_position, count(*) AS n_pairs,
    avg(distance) AS mean_distance, avg(def_rating) AS mean_def_rating,
    CASE WHEN count(*) >= 3 AND count(DISTINCT distance) > 1 AND count(DISTINCT def_rating) > 1
        THEN corr(distance, def_rating) END AS correlation
FROM roster
JOIN (SELECT *, 36 * dist_miles_def / nullif(min_played, 0) AS distance FROM tracked)
    USING (player_id, season, team_id)
WHERE pt_measure_type = 'SpeedDistance' AND isfinite(def_rating) AND isfinite(dist_miles_def)
    AND isfinite(min_played) AND min_played > 0
GROUP BY ALL
