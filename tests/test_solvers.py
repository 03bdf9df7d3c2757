"""Validate distributed ridge regression and nearest-neighbour search against dense NumPy versions."""

import numpy as np
import pytest

from courtledger.operators.neighbours import find_nearest_neighbours
from courtledger.operators.ridge import fit_sparse_ridge
from courtledger.sources.literals import literal_dataframe
from tests.support.tables import collect_sorted_tuples


@pytest.mark.parametrize("block_size", [100, 12], ids=["one block", "tied blocks"])
def test_ridge_matches_dense_solution_within_tolerance(spark, block_size):
    rng = np.random.default_rng(3)
    n_features = 30
    penalty = 40.0
    observations, expected = [], []
    for problem in "ab":
        design = np.zeros((60, n_features))
        weights = rng.uniform(0.5, 3, len(design))
        targets = rng.normal(0, 30, len(design))
        for row, weight, target in zip(design, weights, targets):
            nonzero_indices = [
                0,
                *rng.choice(np.arange(1, n_features), 4, replace=False),
            ]
            row[nonzero_indices] = rng.choice([1.0, -1.0], len(nonzero_indices))
            terms = [
                {"key": int(index), "value": row[index]} for index in nonzero_indices
            ]
            observations.append(
                {
                    "problem": problem,
                    "cluster": int(nonzero_indices[1] % 3),
                    "terms": terms,
                }
                | {"weight": weight, "target": target}
            )
        weighted = design.T * weights
        normal_matrix = weighted @ design + penalty * np.eye(n_features)
        expected.extend(np.linalg.solve(normal_matrix, weighted @ targets))
    schema = """problem string, cluster bigint, weight double, target double,
        terms array<struct<key: bigint, value: double>>"""
    df = literal_dataframe(spark, observations, schema)
    df = df.selectExpr("* EXCEPT (terms)", "map_from_entries(terms) AS terms")
    coefs_df = fit_sparse_ridge(df, penalty, tolerance=0.001, block_size=block_size)
    assert [value for *_, value in collect_sorted_tuples(coefs_df)] == pytest.approx(
        expected, abs=0.001
    )


def search(spark, queries, candidates, k, **options):
    schema = "owner bigint, label string, features array<double>"
    queries_df, candidates_df = (
        literal_dataframe(spark, rows, schema) for rows in (queries, candidates)
    )
    neighbours_df = find_nearest_neighbours(
        queries_df.drop("label"), candidates_df, k, **options
    )
    return collect_sorted_tuples(neighbours_df, "owner", "place", "neighbour", "label")


def test_neighbours_are_exact_with_ties_and_many_identical_points(spark):
    rng = np.random.default_rng(5)

    def make_point(owner, label=None):
        features = (
            [0.0, 0.0, 0.0]
            if owner % 3 == 0
            else rng.integers(-9, 9, 3).astype(float).tolist()
        )
        return {"owner": owner, "label": label, "features": features}

    queries = [make_point(owner) for owner in range(150)]
    candidates = [make_point(owner, label) for owner in range(300) for label in "xy"]
    expected = []
    for query in queries:
        ranked_candidates = sorted(
            (
                np.square(np.subtract(query["features"], c["features"])).sum(),
                c["owner"],
                c["label"],
            )
            for c in candidates
            if c["owner"] != query["owner"]
        )
        for rank, (_, neighbour, label) in enumerate(ranked_candidates[:4], 1):
            expected.append((query["owner"], rank, neighbour, label))
    assert search(spark, queries, candidates, 4, rows_per_task=20) == expected


def test_returns_all_candidates_when_fewer_than_k(spark):
    points = [
        {"owner": owner, "label": "x", "features": [float(owner)]} for owner in (1, 2)
    ]
    assert search(spark, points, points, 5) == [(1, 1, 2, "x"), (2, 1, 1, "x")]
