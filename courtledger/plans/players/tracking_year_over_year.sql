WITH seasons AS (
    SELECT start_year, format('{:04d}-{:02d}', start_year, (start_year + 1) % 100) AS season
    FROM range(10000) years (start_year)
),
speeds AS (
    SELECT player_id, season, start_year, sum(min_played) AS minutes,
        sum(avg_speed * min_played) / sum(min_played) AS speed
    FROM tracked JOIN seasons USING (season)
    WHERE pt_measure_type = 'SpeedDistance' AND isfinite(min_played) AND min_played > 0
        AND isfinite(avg_speed) AND avg_speed > 0
    GROUP BY ALL
)
SELECT s.player_id, s.season, s.minutes AS min_played, s.speed AS avg_speed,
    p.speed AS previous_speed, s.speed / p.speed AS speed_ratio
FROM speeds s LEFT JOIN speeds p ON s.player_id = p.player_id AND s.start_year = p.start_year + 1
