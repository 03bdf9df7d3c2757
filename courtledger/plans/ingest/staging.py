"""Parse each landed response once and stage it as Parquet, so jobs read only what they need.

A staged response has its pull key, arrival order, failure ``reason`` (if any), and its first
result set in ``sets`` along with the row count. Schedule responses where ``can_list`` is true also
have ``game_ids``. ``address`` holds the staged record's file path and row index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.envelope import (
    RESULT_SET_TYPE,
    is_http_ok,
    primary_result_set,
    validate_responses,
)
from courtledger.plans.ingest.artifacts import (
    BOX_SCORES,
    EVENTS,
    SEASON_PARTITION,
    Stage,
    season_partition_value,
)
from courtledger.plans.manifest.backlog import GAMES_DOMAIN
from courtledger.plans.manifest.files import MARK_KEY_COLUMNS
from courtledger.plans.payloads.listings import with_game_ids
from courtledger.plans.payloads.pulls import (
    ARRIVAL_ORDER,
    GAME_FINDER,
    PULL_KEY,
    get_latest_responses,
)
from courtledger.plans.payloads.requests import HTTP_ERROR
from courtledger.session import new_scratch_path
from courtledger.sources.landing import LandingZone

# A pull's failure reason is the exception class a client would raise. This one is for a JSON object
# with missing or malformed result sets.
BAD_ENVELOPE = "ValueError"

_PARTITION_COLUMNS = ["endpoint", SEASON_PARTITION]
_STAGED_SCHEMA = f"""
    league_id bigint, season string, subject string, received_at timestamp, payload_id bigint,
    reason string, can_list boolean, game_ids array<string>, n_rows bigint, sets array<{RESULT_SET_TYPE}>,
    endpoint string, {SEASON_PARTITION} string"""


def stage_new_files(landing: LandingZone, path: str) -> DataFrame:
    """Incrementally stage newly landed files and return all staged responses."""
    writer = _validate_responses(landing.stream()).writeStream.partitionBy(
        *_PARTITION_COLUMNS
    )
    query = writer.trigger(availableNow=True).start(
        f"{path}/responses", "parquet", checkpointLocation=f"{path}/progress"
    )
    query.awaitTermination()
    return _read_staged(landing.spark, f"{path}/responses")


def stage_unmarked(
    payloads: DataFrame, manifest: DataFrame, stages: Sequence[Stage]
) -> DataFrame:
    """Stage the latest responses that ``stages`` may need for one run, skipping committed pulls."""
    endpoint = F.col("endpoint")
    subject = F.col("subject")
    endpoint_domains = {
        stage.endpoint: stage.domain if stage.artifact else None for stage in stages
    }
    is_game = endpoint.isin(BOX_SCORES.endpoint, EVENTS.endpoint)
    if any(stage.domain == GAMES_DOMAIN for stage in stages):
        endpoint_domains |= dict.fromkeys(
            (BOX_SCORES.endpoint, EVENTS.endpoint), GAMES_DOMAIN
        )
    manifest_key = {
        "domain": F.coalesce(
            *(
                F.when(endpoint == name, endpoint_domains[name])
                for name in endpoint_domains
            )
        ),
        "mark_key": F.when(is_game, subject).otherwise(
            F.concat_ws(":", endpoint, "season")
        ),
    }
    pending = (
        payloads.filter(endpoint.isin(*endpoint_domains))
        .filter(is_game | subject.isin([stage.subject for stage in stages]))
        .withColumns(manifest_key)
        .join(manifest, MARK_KEY_COLUMNS, "left_anti")
    )
    path = new_scratch_path(payloads.sparkSession, "staged")
    _validate_responses(
        get_latest_responses(pending, [*PULL_KEY, *manifest_key])
    ).write.parquet(path, partitionBy="endpoint")
    return _read_staged(payloads.sparkSession, path)


def _read_staged(spark: SparkSession, path: str) -> DataFrame:
    row_location = F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index")
    )
    return (
        spark.read.schema(_STAGED_SCHEMA)
        .parquet(path)
        .withColumn("address", row_location)
    )


def _failure_reason() -> Column:
    validation_error = F.col("fault.verdict")
    return (
        F.when(~is_http_ok(), F.coalesce("error_class", F.lit(HTTP_ERROR)))
        .when(validation_error == "not_json", "JSONDecodeError")
        .when(validation_error == "not_object", "TypeError")
        .when(validation_error.isNotNull(), BAD_ENVELOPE)
    )


def _validate_responses(responses: DataFrame) -> DataFrame:
    schedule_document = F.when(F.col("endpoint") == GAME_FINDER, F.col("document"))
    # Game IDs can be extracted from any JSON object, even one that fails envelope validation.
    is_json_object = F.col("usable") | (
        is_http_ok() & (_failure_reason() == BAD_ENVELOPE)
    )
    return with_game_ids(
        validate_responses(responses).withColumn("document", schedule_document)
    ).select(
        *PULL_KEY,
        *ARRIVAL_ORDER,
        season_partition_value(F.col("season")),
        _failure_reason().alias("reason"),
        is_json_object.alias("can_list"),
        F.array_distinct(F.array_compact("game_ids")).alias("game_ids"),
        F.array_size(primary_result_set()["rows"]).cast("bigint").alias("n_rows"),
        F.when(F.col("usable"), F.array(primary_result_set())).alias("sets"),
    )
