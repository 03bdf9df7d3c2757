SELECT run_id, row_number() OVER run AS seq, log_id, line_no, logged_at, level, message,
    (epoch(logged_at) - epoch(lag(logged_at) OVER run))::BIGINT AS gap_seconds,
    count(*) FILTER (level IN ('WARNING', 'ERROR', 'CRITICAL')) OVER run AS problems_so_far
FROM log_records
WHERE run_id IS NOT NULL AND regexp_matches(log_line, 'GET |status=|WARNING|ERROR')
WINDOW run AS (PARTITION BY run_id ORDER BY logged_at, log_id, line_no)
