WITH typed AS (
    SELECT *,
        CASE game_id[:3] WHEN '001' THEN 'Pre Season' WHEN '002' THEN 'Regular Season'
            WHEN '003' THEN 'All Star' WHEN '004' THEN 'Playoffs' END AS season_type,
        if(per_mode = 'PerGame', 1, seconds / 60 / 36) AS weight
    FROM played, (VALUES (false), (true)) spans(is_career), (VALUES ('PerGame'), ('Per36')) modes(per_mode)
)
SELECT player_id, season_type, is_career, if(is_career, 'Career', season) AS season, per_mode,
    sum(pts) / nullif(sum(weight), 0) AS pts, sum(reb) / nullif(sum(weight), 0) AS reb,
    sum(ast) / nullif(sum(weight), 0) AS ast
FROM typed
WHERE season_type IS NOT NULL
GROUP BY ALL
