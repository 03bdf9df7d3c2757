WITH complete AS (
    SELECT season, team_id, unit_id, sum(pts) AS scored, sum(pts - plus_minus) AS allowed,
        sum(fga - oreb + tov + 0.44 * fta)::DOUBLE AS possessions
    FROM full_units
    WHERE pts + plus_minus + fga + fta + oreb + tov IS NOT NULL
    GROUP BY ALL
)
SELECT season, team_id, unit_id AS group_id, min_played, possessions,
    if(possessions > 0, 100 * scored / possessions, NULL) AS off_rating,
    if(possessions > 0, 100 * allowed / possessions, NULL) AS def_rating,
    off_rating - def_rating AS net_rating
FROM (SELECT season, team_id, unit_id, sum(min_played) AS min_played FROM full_units GROUP BY ALL)
LEFT JOIN complete USING (season, team_id, unit_id)
