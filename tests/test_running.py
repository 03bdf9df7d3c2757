"""Tests for running aggregates: correctness with and without hot-key splitting, and task balance."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.ranking import with_ranks
from courtledger.operators.rows import join_summary, prefilter_by_keys, split_by_keys
from courtledger.operators.running import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    previous_non_null,
    running_count,
    running_max,
    running_total,
    with_running_aggregates,
)
from courtledger.sources.literals import literal_dataframe
from tests.support.tables import assert_same_rows, get_physical_plan


def steps():
    value = F.col("value")
    first_step = {
        "place": running_count(),
        "sum_before": running_total(value, PRECEDING_FRAME),
        "highest": running_max(value),
        "group_sum": running_total(value, UNBOUNDED_FRAME),
        "last": previous_non_null(value, default=-99),
    }
    return first_step, {"rises": running_count(value > F.col("last"))}


def compute_expected_running_values(rows):
    unique_rows = {(str(row["key"]), row["time"]): row for row in rows}
    for _, sort_keys in groupby(sorted(unique_rows), key=lambda sort_key: sort_key[0]):
        group, seen, increases = (
            [unique_rows[sort_key] for sort_key in sort_keys],
            [],
            0,
        )
        for row_number, row in enumerate(group, 1):
            preceding_sum = sum(seen)
            previous = seen[-1] if seen else -99
            if row["value"] is not None:
                seen.append(row["value"])
                increases += row["value"] > previous
            yield row | {
                "place": row_number,
                "sum_before": preceding_sum,
                "highest": max(seen, default=None),
                "group_sum": sum(other["value"] or 0 for other in group),
                "last": previous,
                "rises": increases,
            }


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


def test_running_aggregates_match_python_reference(either_spark):
    rng = random.Random(1)
    group_sizes = {"hot": 120, None: 90, "lone": 1} | {
        f"small{i}": 6 for i in range(20)
    }
    rows = [
        {
            "key": key,
            "time": time,
            "value": rng.choice([None] * 6 + [rng.randint(-9, 9)] * 2),
        }
        for key, size in group_sizes.items()
        for time in rng.sample(range(-500, 500), size)
    ]
    rows += rng.choices(rows, k=50) + [rows[-1]] * 150
    rng.shuffle(rows)
    df = literal_dataframe(
        either_spark, rows, "key string, time int, value int"
    ).repartition(3)
    assert_same_rows(
        with_running_aggregates(df, ["key"], ["time"], *steps()),
        compute_expected_running_values(rows),
    )


def test_unskewed_groups_are_shuffled_once_with_downstream_aggregation(spark):
    df = spark.range(1000).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("value")
    )
    totals_df = (
        with_running_aggregates(df, ["key"], ["value"], *steps())
        .groupBy("key")
        .max("rises")
    )
    assert get_physical_plan(totals_df).count("Exchange") == 1


def test_only_groups_exceeding_per_task_row_share_are_hot(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 20)
    df = spark.range(3_000_000).select(key.alias("key"))
    hot_groups = HotGroups.among(df, ["key"])
    assert df.filter(hot_groups.hold_row()).distinct().collect() == [(-1,)]
    assert HotGroups.among(df.limit(30_000), ["key"]).hashes == []


def test_hot_group_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(30_000).withColumn("key", F.lit("hot"))
    hot_groups = HotGroups(
        ["key"], list(df.select(F.xxhash64("key")).first()), min_rows=100
    )
    result_df = with_running_aggregates(
        df, ["key"], ["id"], {"place": running_count()}, hot=hot_groups
    )
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.place == row.id + 1 for row in rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_join_summary_splits_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000)
    df = session.range(0, 80_000, numPartitions=8).withColumn("key", key)
    summary_df = df.groupBy("key").count()

    def get_max_hot_rows_per_task(joined_df):
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
        assert len(rows) == 80_000
        return max(Counter(row.task for row in rows if row.key == -1).values())

    assert get_max_hot_rows_per_task(df.join(summary_df, "key")) == 40_000
    assert get_max_hot_rows_per_task(join_summary(df, summary_df, ["key"])) < 40_000 / 4


def test_prefilter_broadcasts_keys_only_within_size_limit(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert prefilter_by_keys(df, keys_df).count() == 3
    assert prefilter_by_keys(df, keys_df, max_bytes=10) is df


def test_prefilter_drops_most_unmatched_rows_with_millions_of_keys(spark):
    df = spark.range(-100_000, 100_000)
    keys_df = spark.range(2_000_000)
    counts_by_match = dict(
        prefilter_by_keys(df, keys_df).groupBy(F.col("id") >= 0).count().collect()
    )
    assert counts_by_match[True] == 100_000 and counts_by_match[False] < 10_000


def test_split_by_keys_preserves_rows_and_matches_despite_bitmap_collisions(spark):
    nullable_id = F.nullif(F.col("id") % 1000, F.lit(1)).cast("int")
    df = spark.range(2000).select(nullable_id.alias("id"))
    keys_df = spark.range(0, 60_000, 2)
    candidates, unmatched = (
        Counter(row.id for row in split_df.collect())
        for split_df in split_by_keys(df, keys_df, 4096)
    )
    assert candidates + unmatched == dict.fromkeys([0, None, *range(2, 1000)], 2)
    assert unmatched.pop(None) == 2 and unmatched and all(key % 2 for key in unmatched)


def test_ties_share_rank_and_nulls_are_unranked(either_spark):
    values = [3.0, None, 1.5, 3.0, 0.0, -0.0, -2.0, *range(10, 30)]
    rows = [
        {"season": "s", "player": player_id, "pts": pts}
        for player_id, pts in enumerate(values)
    ]
    df = literal_dataframe(either_spark, rows, "season string, player int, pts double")

    def get_expected_rank(pts):
        return (
            None if pts is None else 1 + sum(x is not None and x > pts for x in values)
        )

    ranked_df = with_ranks(df, ["season"], ["player"], ["pts"])
    assert_same_rows(
        ranked_df, [row | {"pts_rank": get_expected_rank(row["pts"])} for row in rows]
    )
