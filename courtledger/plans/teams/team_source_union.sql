SELECT 'game_log' AS source, season, team_id, game_id, game_date, wl, NULL::TEXT AS split_type,
    NULL::TEXT AS split_value, NULL::BIGINT AS gp, NULL::BIGINT AS w, pts::BIGINT AS pts
FROM regular_lines
UNION ALL
SELECT 'season_aggregate', season, team_id, NULL, NULL, NULL, NULL, NULL, count(*),
    count(*) FILTER (wl = 'W'), coalesce(sum(pts), 0)::BIGINT
FROM regular_lines GROUP BY season, team_id
UNION ALL
SELECT 'general_split', season, team_id, NULL, NULL, NULL, 'Location', location, count(*),
    count(*) FILTER (wl = 'W'), coalesce(sum(pts), 0)::BIGINT
FROM regular_lines WHERE location IS NOT NULL GROUP BY season, team_id, location
