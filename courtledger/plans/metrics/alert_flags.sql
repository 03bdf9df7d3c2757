SELECT DISTINCT worker, scraped_at,
    sum(if(metric = 'api_request_failures_total', rise, 0)) OVER one_day > 0 AS permanent_failure,
    5 * sum(if(metric = 'api_retries_total', rise, 0)) OVER five_minutes
        > greatest(sum(if(metric = 'api_requests_total', rise, 0)) OVER five_minutes, 300)
        AS retry_pressure,
    sum(if(metric = 'api_requests_total', rise, 0)) OVER ten_minutes = 0 AS zero_requests,
    sum(if(metric = 'games_failed_total', rise, 0)) OVER one_hour > 10 AS games_failing,
    sum(if(metric = 'job_runs_total' AND outcome = 'error', rise, 0)) OVER one_day > 0
        AS run_error,
    sum(if(metric = 'job_rows_written_total', rise, 0)) OVER one_hour = 0 AS zero_rows
FROM risen
WINDOW in_time AS (PARTITION BY worker ORDER BY epoch_us(scraped_at)),
    five_minutes AS (in_time RANGE 299_999_999 PRECEDING),
    ten_minutes AS (in_time RANGE 599_999_999 PRECEDING),
    one_hour AS (in_time RANGE 3_599_999_999 PRECEDING),
    one_day AS (in_time RANGE 86_399_999_999 PRECEDING)
