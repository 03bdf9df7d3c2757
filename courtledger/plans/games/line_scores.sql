SELECT game_id, team_id, sum(if(period_no = 1, points, 0))::BIGINT AS pts_q1,
    sum(if(period_no = 2, points, 0))::BIGINT AS pts_q2,
    sum(if(period_no = 3, points, 0))::BIGINT AS pts_q3,
    sum(if(period_no = 4, points, 0))::BIGINT AS pts_q4,
    sum(if(period_no > 4, points, 0))::BIGINT AS pts_overtime, sum(points)::BIGINT AS pts,
    greatest(max(last_period) - 4, 0) AS overtimes
FROM (SELECT *, max(period_no) OVER (PARTITION BY game_id) AS last_period FROM read_plays)
WHERE team_id IS NOT NULL AND period_no >= 1
GROUP BY ALL
