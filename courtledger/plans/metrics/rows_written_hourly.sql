WITH written AS (
    SELECT *, ceil(epoch_us(scraped_at) / 3600e6)::BIGINT AS hour_no
    FROM risen WHERE metric = 'job_rows_written_total'
),
every_hour AS (
    SELECT job, unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no
    FROM written GROUP BY job
)
SELECT job, to_timestamp(3600 * hour_no) AS hour_end, coalesce(sum(rise), 0) AS rows_written,
    count(DISTINCT worker) AS workers
FROM every_hour LEFT JOIN written USING (job, hour_no)
GROUP BY ALL
