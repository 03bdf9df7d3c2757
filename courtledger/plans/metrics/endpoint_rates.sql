SELECT to_timestamp(60 * (ceil(epoch_us(scraped_at) / 60e6) + later)) AS window_end,
    metric, endpoint, sum(rise) / 300 AS per_second, count(DISTINCT worker) AS workers
FROM risen, range(5) minutes (later)
WHERE metric IN ('api_requests_total', 'api_retries_total')
GROUP BY ALL
