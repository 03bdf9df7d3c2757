"""Write the rows of loaded pulls to the warehouse tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.text import pad_game_id
from courtledger.operators.cells import columns_from_schema, explode_primary_rows
from courtledger.plans.ingest.artifacts import (
    ARTIFACTS,
    SOURCE_ROW,
    Artifact,
    season_partition_value,
)
from courtledger.plans.ingest.decisions import LOADED
from courtledger.plans.ingest.warehouse import Warehouse
from courtledger.plans.payloads.pulls import LEAGUE_SEASON_KEY
from courtledger.session import run_concurrently


def publish_pulls(pulls: DataFrame, staged: DataFrame, warehouse: Warehouse) -> None:
    """Merge the loaded pulls into their tables. The merge is idempotent."""
    # Safe to collect: the driver already lists these file names to plan the scan of the staged files.
    loaded_files = F.collect_set(
        F.when(F.col("outcome") == LOADED, F.col("address.file"))
    )
    pulls_to_merge = pulls.filter("replaces")
    write_tasks = [
        partial(
            _merge,
            pulls_to_merge,
            _filter_by_files(staged, files),
            ARTIFACTS[name],
            warehouse,
        )
        for name, files in pulls_to_merge.groupBy("artifact")
        .agg(loaded_files)
        .collect()
    ]
    run_concurrently(warehouse.spark, *write_tasks)


def _filter_by_files(staged: DataFrame, files: Sequence[str]) -> DataFrame:
    """Filter staged responses to ``files`` so that Spark prunes all other files from the scan."""
    return staged.filter(F.col("address.file").isin(files))


def _merge(
    pulls: DataFrame, staged: DataFrame, artifact: Artifact, warehouse: Warehouse
) -> None:
    artifact_pulls = pulls.filter(F.col("artifact") == artifact.name)
    addresses = artifact_pulls.filter(F.col("outcome") == LOADED).select("address")
    new_rows = _flatten_responses(
        staged.join(addresses, "address", "left_semi"), artifact
    )
    keys_to_replace = artifact_pulls.select(
        *(F.col(field).alias(name) for name, field in artifact.key.items())
    )
    warehouse.table(artifact).replace(new_rows, clearing=keys_to_replace)


def _flatten_responses(responses: DataFrame, artifact: Artifact) -> DataFrame:
    """Explode each response's primary result set into rows tagged with the source pull's key."""
    pull = F.struct(*LEAGUE_SEASON_KEY, F.col("subject").alias("mark_key")).alias(
        "pull"
    )
    key_columns = [
        F.col(f"pull.{field}").alias(name) for name, field in artifact.key.items()
    ]
    defaults = {"season": F.col("pull.season")}
    if artifact.per_game:
        defaults["game_id"] = F.col("pull.mark_key")
    flattened = explode_primary_rows(
        responses.select(pull, "sets"),
        [
            *key_columns,
            F.col("row_pos").alias(SOURCE_ROW),
            season_partition_value(F.col("pull.season")),
        ],
        columns_from_schema(artifact.columns),
        defaults,
        keep_others=True,
    ).select(*artifact.stored_columns)
    return (
        flattened.withColumn("game_id", pad_game_id())
        if artifact.per_game
        else flattened
    )
