"""Change detection for API responses: schema drift and box score corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.operators.cells import columns_from_schema, explode_primary_rows
from courtledger.operators.envelope import primary_result_set, usable
from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.rows import first_row, join_summary
from courtledger.operators.running import previous_non_null, with_running_aggregates
from courtledger.plans.payloads.pulls import (
    ARRIVAL_ORDER,
    BOX_SCORE,
    PLAYER_TRACKING,
    PULL_KEY,
    get_successful_responses,
)
from courtledger.session import checkpoint

CORRECTED_STATS = ("pts", "reb", "ast")


def _lowercase_headers(headers: str) -> Column:
    return F.transform(headers, lambda header: F.lower(header))


def _header_difference(headers: str, other_headers: str) -> Column:
    return F.sort_array(F.array_except(headers, other_headers))


def detect_header_drift(payloads: DataFrame) -> DataFrame:
    """Find usable responses whose primary headers differ from the baseline.

    The baseline is the most frequent header list per endpoint. For tracking, whose columns depend
    on the measure type, it is computed per endpoint and subject.
    """
    baseline_key = ["endpoint", "measure_type"]
    measure_type = F.when(
        F.col("endpoint") == PLAYER_TRACKING, F.col("subject")
    ).otherwise("")
    responses = checkpoint(
        usable(payloads)
        .select(
            "payload_id",
            "endpoint",
            measure_type.alias("measure_type"),
            primary_result_set()["headers"].alias("headers"),
        )
        .distinct()
    )
    header_counts = responses.groupBy(
        *baseline_key, F.col("headers").alias("baseline")
    ).agg(F.count("*").alias("votes"), F.min("payload_id").alias("first_payload_id"))
    baselines = first_row(
        header_counts, baseline_key, [F.desc("votes"), "first_payload_id"]
    )
    added = _header_difference("headers", "baseline")
    removed = _header_difference("baseline", "headers")
    drift_type = (
        F.when(
            _lowercase_headers("headers") == _lowercase_headers("baseline"), "case_only"
        )
        .when(F.array_size(added) + F.array_size(removed) == 0, "reordered")
        .otherwise("changed")
    )
    return (
        join_summary(responses, baselines, baseline_key)
        .filter(F.col("headers") != F.col("baseline"))
        .select(
            "payload_id",
            "endpoint",
            drift_type.alias("drift"),
            F.array_join(added, ",").alias("added"),
            F.array_join(removed, ",").alias("removed"),
        )
    )


def _extract_player_stats(responses: DataFrame) -> DataFrame:
    """Build ``lines``, a player-to-stats map per usable response, from each player's first row."""
    stats_ddl = ", ".join(f"{stat} int" for stat in CORRECTED_STATS)
    columns = columns_from_schema(f"player_id bigint, {stats_ddl}")
    rows = explode_primary_rows(
        usable(responses),
        [*PULL_KEY, *ARRIVAL_ORDER, "row_pos"],
        columns,
        keep_empty=True,
    )
    entry = F.when(
        F.col("player_id").isNotNull(),
        F.struct("player_id", F.struct(*CORRECTED_STATS)),
    )
    return (
        first_row(rows, ["payload_id", "player_id"], ["row_pos"])
        .groupBy(*PULL_KEY, *ARRIVAL_ORDER)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("lines"))
    )


def detect_box_score_corrections(payloads: DataFrame) -> DataFrame:
    """Find players added, removed or changed between consecutive usable box score versions."""
    box_scores = payloads.filter(F.col("endpoint") == BOX_SCORE)
    versions = with_running_aggregates(
        _extract_player_stats(get_successful_responses(box_scores)),
        PULL_KEY,
        ARRIVAL_ORDER,
        {
            f"previous_{name}": previous_non_null(F.col(name))
            for name in ("payload_id", "lines")
        },
        hot=HotGroups.among(box_scores, PULL_KEY),
    )
    player_ids = F.array_union(F.map_keys("previous_lines"), F.map_keys("lines"))
    stats_by_version = {
        "old": F.try_element_at("previous_lines", "player_id"),
        "new": F.try_element_at("lines", "player_id"),
    }
    change_type = (
        F.when(stats_by_version["old"].isNull(), "added")
        .when(stats_by_version["new"].isNull(), "removed")
        .otherwise("changed")
    )
    return (
        versions.withColumn("player_id", F.explode(player_ids))
        .filter(~stats_by_version["old"].eqNullSafe(stats_by_version["new"]))
        .select(
            "payload_id",
            "player_id",
            "previous_payload_id",
            F.col("subject").alias("game_id"),
            change_type.alias("change"),
            *(
                stats[stat].alias(f"{version}_{stat}")
                for stat in CORRECTED_STATS
                for version, stats in stats_by_version.items()
            ),
        )
    )
