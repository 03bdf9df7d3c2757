"""Failure, retry and rate limit metrics for API requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.times import MICROS
from courtledger.operators.running import previous_non_null, with_running_aggregates

HTTP_ERROR = "HTTPError"
NO_RESPONSE_ERRORS = ("Timeout", "ConnectionError")
TOO_MANY_REQUESTS = 429
MIN_SERVER_ERROR_STATUS = 500

# Minimum interval between a collector's consecutive requests.
MIN_GAP_SECONDS = 1.0


def _get_distinct_attempts(payloads: DataFrame) -> DataFrame:
    columns = (
        "payload_id",
        "request_id",
        "attempt",
        "endpoint",
        "http_status",
        "error_class",
    )
    return payloads.select(*columns).distinct()


def _has_no_response() -> Column:
    return F.col("error_class").isin(*NO_RESPONSE_ERRORS)


def _is_server_error() -> Column:
    return (F.col("error_class") == HTTP_ERROR) & (
        F.col("http_status") >= MIN_SERVER_ERROR_STATUS
    )


def _was_rate_limited() -> Column:
    return F.col("http_status") == TOO_MANY_REQUESTS


def is_transient() -> Column:
    """Return whether an attempt failed with a retryable error; never null."""
    is_throttled = (F.col("error_class") == HTTP_ERROR) & _was_rate_limited()
    return F.coalesce(
        _has_no_response() | _is_server_error() | is_throttled, F.lit(False)
    )


def summarize_failure_reasons(payloads: DataFrame) -> DataFrame:
    """Count requests whose final attempt failed, by endpoint and reason.

    Reasons match the failure counter's labels, which classify a final 429 as
    ``http_4xx_non_429``; ``rate_limited`` gives the number of those 429s.
    """
    outcome = F.struct(
        "attempt", "payload_id", "endpoint", "http_status", "error_class"
    )
    reason = (
        F.when(_has_no_response(), "timeout")
        .when(_is_server_error(), "http_5xx")
        .otherwise("http_4xx_non_429")
    )
    return (
        _get_distinct_attempts(payloads)
        .groupBy("request_id")
        .agg(F.max(outcome).alias("last"), F.count("*").alias("attempts"))
        .select("last.*", "attempts")
        .filter(F.col("error_class").isNotNull())
        .groupBy("endpoint", reason.alias("reason"))
        .agg(
            F.count("*").alias("failures"),
            F.sum("attempts").alias("attempts"),
            F.count_if(_was_rate_limited()).alias("rate_limited"),
        )
    )


def summarize_retry_usage(payloads: DataFrame) -> DataFrame:
    """Summarize retries, transient and permanent errors, and share of all retries per endpoint."""
    is_retry = F.col("attempt") > 1
    is_error = F.col("error_class").isNotNull()
    endpoint_stats = (
        _get_distinct_attempts(payloads)
        .groupBy("endpoint")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.count("*").alias("attempts"),
            F.count_if(is_retry).alias("retries"),
            F.count_if(is_transient()).alias("transient_errors"),
            F.count_if(is_error & ~is_transient()).alias("permanent_errors"),
            F.count_if(is_retry & ~is_error).alias("recovered"),
        )
    )
    total_retries = _get_distinct_attempts(payloads).agg(F.count_if(is_retry)).scalar()
    return endpoint_stats.withColumn(
        "retry_share", F.try_divide("retries", total_retries)
    )


def summarize_request_pacing(
    payloads: DataFrame, min_gap_seconds: float = MIN_GAP_SECONDS
) -> DataFrame:
    """Count minimum-interval violations and rate-limited attempts for each league's collector.

    Only response arrival times are recorded, so gaps are measured between arrivals.
    """
    arrival_micros = F.unix_micros("received_at")
    gap = F.col("gap")
    is_below_min_gap = gap < min_gap_seconds
    attempts = with_running_aggregates(
        payloads.select("league_id", "received_at", "payload_id", "http_status"),
        ["league_id"],
        ["received_at", "payload_id"],
        {"arrival_before": previous_non_null(arrival_micros)},
    )
    return (
        attempts.withColumn("gap", (arrival_micros - F.col("arrival_before")) / MICROS)
        .groupBy("league_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min(gap).alias("shortest_gap"),
            F.count_if(is_below_min_gap).alias("too_soon"),
            F.count_if(_was_rate_limited()).alias("rate_limited"),
            F.count_if(_was_rate_limited() & is_below_min_gap).alias(
                "limited_when_too_soon"
            ),
        )
    )
