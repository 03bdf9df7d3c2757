WITH registered (kind, metric) AS (
    VALUES ('inc', 'api_requests_total'), ('inc', 'api_retries_total'),
        ('inc', 'api_request_failures_total'), ('inc', 'games_failed_total'),
        ('inc', 'job_rows_written_total'), ('inc', 'job_runs_total'),
        ('observe', 'api_request_duration_seconds'), ('observe', 'job_duration_seconds')
),
counted AS (
    SELECT kind, metric, pairs, label_text, amount FROM reported WHERE accepted
    UNION ALL
    SELECT kind, metric, [], '', NULL
    FROM registered ANTI JOIN (FROM reported WHERE accepted) USING (kind, metric)
),
bucketed AS (
    SELECT *, unnest(string_split('0.005 0.01 0.025 0.05 0.1 0.25 0.5 1 2.5 5 10 +Inf', ' ')) AS le
    FROM counted WHERE kind = 'observe'
)
SELECT 'counter' AS metric_type, metric, metric AS sample_name, label_text,
    coalesce(sum(amount), 0) AS sample_value
FROM counted WHERE kind = 'inc' GROUP BY ALL
UNION ALL
SELECT 'histogram', metric, metric || '_sum', label_text, coalesce(sum(amount), 0)
FROM counted WHERE kind = 'observe' GROUP BY ALL
UNION ALL
SELECT 'histogram', metric, metric || '_count', label_text, count(amount)
FROM counted WHERE kind = 'observe' GROUP BY ALL
UNION ALL
SELECT 'histogram', metric, metric || '_bucket',
    '{' || array_to_string([
        pair.text FOR pair IN list_sort(list_append(
            pairs, {'name': 'le', 'value': le, 'text': 'le="' || le || '"'}
        ))
    ], ',') || '}',
    count(*) FILTER (amount <= le::DOUBLE)
FROM bucketed GROUP BY metric, pairs, le
