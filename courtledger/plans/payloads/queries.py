"""Report queries on landed API responses, read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.plans.payloads import changes, contents, listings, requests, validation
from courtledger.session import new_scratch_path
from courtledger.sources import schemas
from courtledger.sources.dataset import Dataset
from courtledger.sources.landing import LandingZone


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored responses in a landing zone and validate each successful one."""
    scratch_dir = new_scratch_path(spark, "validation")
    landing = LandingZone(spark, f"{scratch_dir}/landing", schemas.PAYLOADS)
    landing.deliver(Dataset(spark, data_dir).payloads)
    validated = validation.validate_and_publish(
        landing.read(), f"{scratch_dir}/responses"
    )
    return validated.select("payload_id", "endpoint", "verdict", "set_pos", "row_pos")


def envelope_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result set rows that are not flat lists of the expected length."""
    return validation.find_row_violations(Dataset(spark, data_dir).payloads)


def result_set_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result sets of each usable response, with snake-case table names."""
    return contents.build_result_set_catalog(Dataset(spark, data_dir).payloads)


def flatten_result_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest responses of all endpoints into typed cells."""
    return contents.flatten_cells(Dataset(spark, data_dir).payloads)


def payload_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the request parameters of successful responses."""
    return contents.summarize_parameter_usage(Dataset(spark, data_dir).payloads)


def enumerate_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each league season's game IDs, numbered by first occurrence in its schedule."""
    return listings.listed_games(Dataset(spark, data_dir).payloads)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses whose headers differ from their endpoint's baseline."""
    return changes.detect_header_drift(Dataset(spark, data_dir).payloads)


def box_stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive versions of each box score."""
    return changes.detect_box_score_corrections(Dataset(spark, data_dir).payloads)


def request_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests whose final attempt failed, by endpoint and reason."""
    return requests.summarize_failure_reasons(Dataset(spark, data_dir).payloads)


def retry_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry usage by endpoint."""
    return requests.summarize_retry_usage(Dataset(spark, data_dir).payloads)


def request_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API rate limit compliance for each league's collector."""
    return requests.summarize_request_pacing(Dataset(spark, data_dir).payloads)
