WITH wanted AS (
    SELECT unnest(['api_requests_total', 'api_retries_total']) AS metric,
        '{endpoint="' || endpoint || '"}' AS label_text
    FROM (VALUES ('leaguegamefinder'), ('boxscoretraditionalv2'), ('playbyplayv2')) t(endpoint)
    UNION ALL
    SELECT 'job_runs_total', '{job="ingest_games",outcome="' || unnest(['success', 'error']) || '"}'
)
SELECT metric, label_text, coalesce(sum(amount), 0) AS total
FROM wanted LEFT JOIN (FROM reported WHERE accepted AND kind = 'inc') USING (metric, label_text)
GROUP BY metric, label_text
