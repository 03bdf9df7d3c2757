WITH bounds AS (
    SELECT unnest(range(1, 13))::INT AS bucket_no,
        unnest(string_split('0.005 0.01 0.025 0.05 0.1 0.25 0.5 1 2.5 5 10 +Inf', ' ')) AS le
),
counted AS (
    SELECT label_text, bucket_no, le, count(*) FILTER (amount <= le::DOUBLE) AS cumulative,
        count(*) AS total_count, sum(amount) AS total_sum
    FROM reported, bounds
    WHERE accepted AND kind = 'observe' AND metric = 'api_request_duration_seconds'
    GROUP BY ALL
)
SELECT label_text, bucket_no, le,
    cumulative - lag(cumulative, 1, 0) OVER (PARTITION BY label_text ORDER BY bucket_no)
        AS in_bucket,
    cumulative, total_count, total_sum
FROM counted
