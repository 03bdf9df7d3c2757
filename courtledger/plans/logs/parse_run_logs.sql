WITH details AS (
    SELECT r.log_id, r.line_no, count(*) AS n,
        string_agg(l.log_line, chr(10) ORDER BY l.line_no) AS detail
    FROM (FROM log_lines WHERE logged_at IS NULL) l
    ASOF JOIN log_records r ON l.log_id = r.log_id AND l.line_no > r.line_no
    GROUP BY ALL
)
SELECT log_id, line_no, league_id, logged_at, level, run_id, logger, message,
    coalesce(n, 0) AS extra_lines, detail
FROM log_records LEFT JOIN details USING (log_id, line_no)
