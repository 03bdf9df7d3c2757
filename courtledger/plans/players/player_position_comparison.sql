WITH lines AS (
    SELECT season, player_id, team_id, player_position, sum(seconds) / 60 AS min_played,
        36 * sum(COLUMNS('^(pts|reb|ast|stl|blk|tov)$')) AS '\0'
    FROM regular_played JOIN roster USING (season, player_id, team_id)
    WHERE player_position IS NOT NULL
    GROUP BY season, player_id, team_id, player_position
    HAVING sum(seconds) > 0
)
SELECT season, player_id, team_id, player_position, min_played,
    pts / min_played AS pts, sum(pts) OVER peers / sum(min_played) OVER peers AS position_pts,
    reb / min_played AS reb, sum(reb) OVER peers / sum(min_played) OVER peers AS position_reb,
    ast / min_played AS ast, sum(ast) OVER peers / sum(min_played) OVER peers AS position_ast,
    stl / min_played AS stl, sum(stl) OVER peers / sum(min_played) OVER peers AS position_stl,
    blk / min_played AS blk, sum(blk) OVER peers / sum(min_played) OVER peers AS position_blk,
    tov / min_played AS tov, sum(tov) OVER peers / sum(min_played) OVER peers AS position_tov
FROM lines
WINDOW peers AS (PARTITION BY season, player_position)
