WITH sums AS (
    SELECT game_id, team_id, count(*) AS n, sum(coalesce(pts, 0))::BIGINT AS box_pts,
        sum(coalesce(reb, 0))::BIGINT AS box_reb, sum(coalesce(ast, 0))::BIGINT AS box_ast,
        sum(if(started, 0, coalesce(pts, 0)))::BIGINT AS bench_pts
    FROM box_lines GROUP BY ALL
),
scored AS (SELECT game_id, team_id, sum(points)::BIGINT AS event_pts FROM read_plays GROUP BY ALL)
SELECT game_id, team_id, coalesce(n, 0) AS players, box_pts, box_reb, box_ast, bench_pts,
    pts AS schedule_pts, event_pts,
    CASE WHEN n IS NULL THEN 'no_box' WHEN season IS NULL THEN 'no_schedule'
        WHEN (pts = box_pts AND reb = box_reb AND ast = box_ast) IS NOT TRUE THEN 'schedule_differs'
        WHEN event_pts <> box_pts THEN 'events_differ' ELSE 'ok' END AS verdict
FROM sums FULL JOIN club_lines USING (game_id, team_id) LEFT JOIN scored USING (game_id, team_id)
