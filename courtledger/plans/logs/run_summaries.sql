WITH tagged AS (
    SELECT *, split_part(message, ' ', 1) AS tag,
        epoch(logged_at) - epoch(lag(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at))
            AS silence
    FROM log_records WHERE run_id IS NOT NULL
),
starts AS (
    SELECT run_id, split_part(message, ' ', 2)[12:] AS subcommand,
        split_part(message, ' ', 3)[8:] AS season
    FROM log_records
    WHERE regexp_full_match(message, 'run\.start subcommand=[^ ]* season=[^ ]*')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, log_id, line_no) = 1
)
SELECT run_id, subcommand, season, min(logged_at) AS started_at, max(logged_at) AS last_seen_at,
    CASE WHEN bool_or(tag = 'run.failed') THEN 'error'
        WHEN bool_or(tag = 'run.complete') THEN 'success' ELSE 'unfinished' END AS outcome,
    count(*) FILTER (tag = 'job.game_complete') AS games_processed,
    count(*) FILTER (tag = 'game' AND contains(message, ' failed: ')) AS games_failed,
    count(*) FILTER (tag = 'job.wrote') AS pulls_written,
    count(*) FILTER (tag = 'job.skip') AS pulls_skipped,
    count(*) FILTER (tag = 'retrying') AS retries,
    coalesce(max(silence), 0)::BIGINT AS longest_silence, longest_silence > 60 AS stalled
FROM tagged LEFT JOIN starts USING (run_id)
GROUP BY run_id, subcommand, season
