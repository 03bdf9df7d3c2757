WITH attempts AS (
    SELECT *, epoch(received_at - lag(received_at) OVER (
        PARTITION BY league_id ORDER BY received_at, payload_id)) AS gap
    FROM (SELECT DISTINCT payload_id, league_id, received_at, http_status FROM payloads)
)
SELECT league_id, count(*) AS attempts, min(gap) AS shortest_gap,
    count(*) FILTER (gap < 1) AS too_soon, count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status = 429 AND gap < 1) AS limited_when_too_soon
FROM attempts
GROUP BY league_id
