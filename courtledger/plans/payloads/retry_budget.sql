SELECT *, retries / nullif(sum(retries) OVER (), 0) AS retry_share
FROM (
    SELECT endpoint, count(DISTINCT request_id) AS requests, count(*) AS attempts,
        count(*) FILTER (attempt > 1) AS retries,
        count(*) FILTER (
            error_class IN ('Timeout', 'ConnectionError')
            OR error_class = 'HTTPError' AND (http_status = 429 OR http_status >= 500)
        ) AS transient_errors,
        count(error_class) - transient_errors AS permanent_errors,
        count(*) FILTER (attempt > 1 AND error_class IS NULL) AS recovered
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM payloads)
    GROUP BY endpoint
)
