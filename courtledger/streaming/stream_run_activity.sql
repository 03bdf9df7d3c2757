WITH flagged AS (
    SELECT *,
        epoch(logged_at) - epoch(lag(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at)) > 60
            AS after_stall
    FROM log_records WHERE run_id IS NOT NULL
)
SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_records,
    count(*) FILTER (level IN ('WARNING', 'ERROR', 'CRITICAL')) AS problems
FROM (
    SELECT *, count(*) FILTER (after_stall) OVER (PARTITION BY run_id ORDER BY logged_at) AS stretch
    FROM flagged
)
GROUP BY run_id, stretch
