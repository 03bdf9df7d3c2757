WITH typed AS (
    SELECT *,
        CASE game_id[:3] WHEN '001' THEN 'Pre Season' WHEN '002' THEN 'Regular Season'
            WHEN '003' THEN 'All Star' WHEN '004' THEN 'Playoffs' END AS season_type,
        unnest([false, true]) AS is_career
    FROM played
)
SELECT player_id, season_type, is_career, if(is_career, 'Career', season) AS season,
    count(*) AS gp, count(DISTINCT team_id) AS n_teams, sum(seconds) / 60 AS min_played,
    sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast,
    avg(pts) AS pts_per_game, sum(fgm) / nullif(sum(fga), 0) AS fg_pct
FROM typed
WHERE season_type IS NOT NULL
GROUP BY ALL
