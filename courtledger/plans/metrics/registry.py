"""Definitions of the metrics reported by ingestion jobs."""

REQUESTS = "api_requests_total"
RETRIES = "api_retries_total"
REQUEST_FAILURES = "api_request_failures_total"
GAMES_FAILED = "games_failed_total"
ROWS_WRITTEN = "job_rows_written_total"
RUNS = "job_runs_total"
REQUEST_DURATION = "api_request_duration_seconds"
JOB_DURATION = "job_duration_seconds"

# Help text by metric name. Every snapshot includes these metrics, defaulting to 0 if unreported.
COUNTERS = {
    REQUESTS: "Requests sent to the statistics service.",
    RETRIES: "Attempts after the first.",
    REQUEST_FAILURES: "Requests that failed for good.",
    GAMES_FAILED: "Games that could not be loaded.",
    ROWS_WRITTEN: "Rows written to published tables.",
    RUNS: "Finished runs.",
}
HISTOGRAMS = {
    REQUEST_DURATION: "Seconds that a request took.",
    JOB_DURATION: "Seconds that a load took.",
}

# Histogram bucket upper bounds, formatted as ``le`` label values.
BUCKET_BOUNDS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "0.5",
    "1",
    "2.5",
    "5",
    "10",
    "+Inf",
)
