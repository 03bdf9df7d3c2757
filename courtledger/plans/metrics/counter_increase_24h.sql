SELECT to_timestamp(3600 * (ceil(epoch_us(scraped_at) / 3600e6) + later)) AS window_end,
    metric, outcome, sum(rise) AS increase, count(*) AS n_samples
FROM risen, range(24) hours (later)
WHERE metric IN (
    'api_requests_total', 'api_request_failures_total', 'games_failed_total', 'job_runs_total'
)
GROUP BY ALL
