WITH modes AS (
    SELECT *, unnest(['PerGame', 'Per36']) AS per_mode,
        nullif(unnest([gp, if(isfinite(min_played), min_played / 36, NULL)]), 0) AS divisor
    FROM tracked
)
SELECT season, player_id, team_id, pt_measure_type, per_mode,
    if(isfinite(dist_miles), dist_miles, NULL) / divisor AS dist_miles, touches / divisor AS touches,
    if(isfinite(time_of_poss), time_of_poss, NULL) / divisor AS time_of_poss,
    passes_made / divisor AS passes_made, passes_received / divisor AS passes_received
FROM modes
