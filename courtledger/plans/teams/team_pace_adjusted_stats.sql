WITH complete AS (
    SELECT *, fga - oreb + tov + 0.44 * fta AS possessions,
        avg(possessions) OVER (PARTITION BY season) AS usual
    FROM regular_lines
    WHERE pts + reb + ast + tov + fga + fta + oreb IS NOT NULL
)
SELECT season, team_id, count(*) AS gp,
    if(sum(possessions) > 0, any_value(usual) * sum(pts) / sum(possessions), NULL) AS pts,
    if(sum(possessions) > 0, any_value(usual) * sum(reb) / sum(possessions), NULL) AS reb,
    if(sum(possessions) > 0, any_value(usual) * sum(ast) / sum(possessions), NULL) AS ast,
    if(sum(possessions) > 0, any_value(usual) * sum(tov) / sum(possessions), NULL) AS tov
FROM complete
GROUP BY season, team_id
