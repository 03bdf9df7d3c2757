SELECT endpoint,
    CASE WHEN error_class IN ('Timeout', 'ConnectionError') THEN 'timeout'
        WHEN error_class = 'HTTPError' AND http_status >= 500 THEN 'http_5xx'
        ELSE 'http_4xx_non_429' END AS reason,
    count(*) AS failures, sum(n_attempts)::BIGINT AS attempts,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_attempts
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM payloads)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, payload_id DESC) = 1
)
WHERE error_class IS NOT NULL
GROUP BY ALL
