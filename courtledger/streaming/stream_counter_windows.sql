SELECT to_timestamp(60 * (floor(epoch_us(emitted_at) / 60e6) - earlier)) AS window_start, metric,
    sum(amount) AS total, count(*) AS increments, sum(amount) / 300 AS per_second
FROM reported, range(5) minutes (earlier)
WHERE accepted AND kind = 'inc' AND epoch_us(received_at) - epoch_us(emitted_at) <= 600e6
GROUP BY ALL
