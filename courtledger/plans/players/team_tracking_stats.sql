WITH cleaned AS (
    SELECT season, team_id,
        if(
            isfinite(COLUMNS('min_played|dist_miles.*|avg_speed')),
            COLUMNS('min_played|dist_miles.*|avg_speed'),
            NULL
        ) AS '\0'
    FROM tracked WHERE pt_measure_type = 'SpeedDistance'
)
SELECT season, team_id, team_name, count(*) AS n_players, sum(min_played) AS min_played,
    sum(dist_miles) AS dist_miles, sum(dist_miles_off) AS dist_miles_off,
    sum(dist_miles_def) AS dist_miles_def,
    sum(avg_speed * min_played) FILTER (min_played > 0)
        / sum(min_played) FILTER (min_played > 0 AND avg_speed IS NOT NULL) AS avg_speed
FROM cleaned LEFT JOIN teams USING (team_id)
GROUP BY ALL
