SELECT to_timestamp(60 * (ceil(epoch_us(scraped_at) / 60e6) + later)) AS window_end,
    sum(if(metric = 'api_requests_total', rise, 0)) / 300 AS request_rate,
    sum(if(metric = 'api_retries_total', rise, 0)) / 300 AS retry_rate,
    retry_rate / greatest(request_rate, 1) AS retry_ratio
FROM risen, range(5) minutes (later)
WHERE metric IN ('api_requests_total', 'api_retries_total')
GROUP BY window_end
