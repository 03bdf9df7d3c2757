WITH games AS (
    SELECT *,
        (fga - oreb + tov + 0.44 * fta + opp.fga - opp.oreb + opp.tov + 0.44 * opp.fta) / 2
            AS possessions
    FROM regular_paired
    WHERE pts + opp.pts IS NOT NULL AND min_played > 0 AND opp.min_played > 0 AND possessions > 0
)
SELECT *, pace / nullif(avg(pace) OVER league, 0) AS pace_index,
    off_rating / nullif(avg(off_rating) OVER league, 0) AS off_index,
    def_rating / nullif(avg(def_rating) OVER league, 0) AS def_index
FROM (
    SELECT season, team_id, count(*) AS gp, 240 * sum(possessions) / sum(min_played) AS pace,
        100 * sum(pts) / sum(possessions) AS off_rating,
        100 * sum(opp.pts) / sum(possessions) AS def_rating,
        100 * sum(pts - opp.pts) / sum(possessions) AS net_rating
    FROM games
    GROUP BY ALL
)
WINDOW league AS (PARTITION BY season)
