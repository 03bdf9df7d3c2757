"""Playing styles: which player seasons resemble each other."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.neighbours import find_nearest_neighbours
from courtledger.plans.players.lines import PLAYER_SEASON_KEY, aggregate_player_stats
from courtledger.session import checkpoint

FEATURES = ("pts", "reb", "ast", "stl", "blk", "fg3a")
MIN_MINUTES = 100

_PROFILES_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4


def profiles(box_scores: DataFrame, min_minutes: float = MIN_MINUTES) -> DataFrame:
    """Player seasons with their ``FEATURES`` per minute, standardised over all of them."""
    rates = checkpoint(
        aggregate_player_stats(box_scores, PLAYER_SEASON_KEY, *FEATURES)
        .filter(F.col("min_played") >= min_minutes)
        .withColumns({name: F.try_divide(name, "min_played") for name in FEATURES})
    )
    scales = rates.agg(
        *(
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in FEATURES
        )
    ).first()
    return rates.withColumns(
        {
            name: (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
            for name, (mean, deviation) in zip(FEATURES, scales)
        }
    )


def find_similar_players(
    standardised: DataFrame, season: str, count: int = 5
) -> DataFrame:
    """For each of a season's :func:`profiles`, the most similar earlier ones of other players."""
    points = standardised.select(
        F.col("player_id").alias("owner"),
        F.col("season").alias("label"),
        F.array(*FEATURES).alias("features"),
    )
    current = points.filter(F.col("label") == season).drop("label")
    found = find_nearest_neighbours(
        current, points.filter(F.col("label") < season), count
    )
    return found.toDF(
        "player_id", "place", "comparable_id", "comparable_season", "distance"
    )


def with_archetypes(standardised: DataFrame, count: int = 6) -> DataFrame:
    """Add to the :func:`profiles` their ``archetype``, a k-means group numbered from 0.

    k-means draws its start partition by partition. The profiles are therefore laid out in a way
    that depends only on the data, so that every cluster finds the same groups.
    """
    n_profiles = standardised.count()
    if n_profiles == 0:
        return standardised.withColumn("archetype", F.lit(0))
    partitions = max(_MIN_PARTITIONS, math.ceil(n_profiles / _PROFILES_PER_PARTITION))
    points = checkpoint(
        standardised.repartition(partitions, *PLAYER_SEASON_KEY).sortWithinPartitions(
            *PLAYER_SEASON_KEY
        )
    ).withColumn("features", array_to_vector(F.array(*FEATURES)))
    model = KMeans(
        k=count, seed=1, maxIter=100, tol=0.01, predictionCol="archetype"
    ).fit(points)
    return model.transform(points).drop("features")


def compute_centroids(grouped: DataFrame) -> DataFrame:
    """Each archetype's size and mean features."""
    means = (F.avg(name).alias(f"mean_{name}") for name in FEATURES)
    return grouped.groupBy("archetype").agg(F.count("*").alias("n_profiles"), *means)


def compute_centroid_distances(grouped: DataFrame, means: DataFrame) -> DataFrame:
    """Each profile with its archetype and its ``distance`` from that archetype's mean."""
    squares = sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURES)
    return grouped.join(means, "archetype").select(
        *PLAYER_SEASON_KEY, "min_played", "archetype", F.sqrt(squares).alias("distance")
    )
