"""Validate estimates and models against exact solutions, error bounds and held-out seasons."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtledger.catalog import (
    get_named_queries,
    load_sql_definitions,
    with_shared_ctes,
)
from courtledger.operators.linear_models import LinearModel
from courtledger.plans.lineups import rotations
from courtledger.plans.models import player_value, shot_quality, styles, win_probability
from courtledger.sources import schemas
from courtledger.sources.dataset import Dataset
from courtledger.sources.literals import literal_dataframe
from tests.support.tables import collect_rows, run_sql, collect_sorted_tuples

QUERIES = get_named_queries()
CONTEXTS_SCHEMA = """season string, team_id bigint, context_set string, context string,
    group_id string, min_played double, plus_minus bigint"""
PLAYER_SEASON_KEY = ["season", "player_id"]


class Tables:
    """Runs named queries and SQL on a folder of input tables, returning pandas DataFrames."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def query(self, name, key=None):
        pdf = pd.DataFrame(collect_rows(QUERIES[name](self.spark, self.folder)))
        return pdf.set_index(key).sort_index() if key else pdf

    def sql(self, statement):
        return pd.DataFrame(run_sql(self.folder, with_shared_ctes(statement)))

    def player_seasons(self):
        totals = (
            self.sql("FROM regular_played")
            .groupby(PLAYER_SEASON_KEY)
            .sum(numeric_only=True)
        )
        return totals[totals.seconds >= 6000]

    def profiles(self):
        totals = self.player_seasons()
        rates = totals[list(styles.FEATURES)].div(totals.seconds, axis=0)
        return (rates - rates.mean()) / rates.std(ddof=0)


@pytest.fixture(scope="module")
def hostile(spark, folders):
    return Tables(spark, folders["hostile"])


@pytest.fixture(scope="module")
def medium(spark, folders):
    return Tables(spark, folders["medium"])


def assert_quantiles(estimates, groups, percentiles, error):
    assert len(estimates) == groups.ngroups
    for key, values in groups:
        for percentile in percentiles:
            estimate = estimates.loc[key, f"p{percentile}"]
            n = len(values)
            assert (values < estimate - 1e-9).sum() <= (
                percentile / 100 + error
            ) * n + 1
            assert (values <= estimate + 1e-9).sum() >= (
                percentile / 100 - error
            ) * n - 1


def test_latency_quantiles_have_rank_error_within_half_percent(medium):
    key = ["event_date", "label_text"]
    latencies = medium.sql(
        """SELECT emitted_at::DATE AS event_date, label_text, amount FROM reported
        WHERE accepted AND kind = 'observe' AND metric = 'api_request_duration_seconds'"""
    ).groupby(key)["amount"]
    actual = medium.query("latency_quantiles_approx", key)
    assert_quantiles(actual, latencies, (50, 95, 99), error=0.005)
    assert list(actual.observations) == list(latencies.size())
    assert list(actual.max_seconds) == list(latencies.max())


def test_scoring_benchmarks_have_rank_error_within_one_percent(hostile):
    key = ["player_position", "age_years"]
    cohorts = hostile.sql(
        """SELECT season, player_id, team_id, player_position, floor(age)::INT AS age_years,
            36 * 60 * sum(pts) / sum(seconds) AS rate
        FROM regular_played JOIN roster USING (season, player_id, team_id)
        WHERE player_position IS NOT NULL AND age BETWEEN 0 AND 100
        GROUP BY ALL HAVING sum(seconds) >= 3600"""
    ).groupby(key)
    actual = hostile.query("career_benchmarks_approx", key)
    assert_quantiles(actual, cohorts["rate"], (25, 50, 90), error=0.01)
    assert list(actual.n_lines) == list(cohorts.size())
    assert list(actual.n_players) == pytest.approx(
        list(cohorts["player_id"].nunique()), rel=0.05
    )


def test_adjusted_ratings_match_exact_solution(hostile):
    actual = hostile.query("opponent_adjusted_ratings", ["season", "team_id"])
    games = hostile.sql(
        """SELECT season, team_id, opp.team_id AS rival, pts - opp.pts AS margin
        FROM regular_paired WHERE season = opp.season AND margin IS NOT NULL"""
    )
    for season, season_games in games.groupby("season"):
        matchup_counts = pd.crosstab(
            season_games.team_id, season_games.rival
        ).to_numpy()
        matrix = np.diag(matchup_counts.sum(axis=1) + 1) - matchup_counts
        expected = np.linalg.solve(matrix, season_games.groupby("team_id").margin.sum())
        assert list(actual.loc[season].rating) == pytest.approx(expected, abs=0.001)
        assert list(actual.loc[season].gp) == list(matchup_counts.sum(axis=1))


def test_adjusted_plus_minus_matches_ridge_solution(hostile):
    actual = hostile.query("adjusted_plus_minus", PLAYER_SEASON_KEY)
    valid_lineups = hostile.sql(
        "FROM full_units WHERE min_played > 0 AND plus_minus IS NOT NULL"
    )
    for season, lineups in valid_lineups.groupby("season"):
        design = (
            pd.get_dummies(lineups.members.explode())
            .groupby(level=0)
            .sum()
            .to_numpy(float)
        )
        matrix = (design.T * lineups.min_played.to_numpy()) @ design + 200 * np.eye(
            design.shape[1]
        )
        expected = np.linalg.solve(
            matrix, design.T @ (48 * lineups.plus_minus.to_numpy())
        )
        assert list(actual.loc[season].impact) == pytest.approx(expected, abs=0.01)
        assert list(actual.loc[season].n_units) == list(design.sum(axis=0))


def test_box_plus_minus_matches_weighted_least_squares(hostile):
    totals = hostile.player_seasons()
    rates = totals.div(totals.seconds / (36 * 60), axis=0)
    design = np.column_stack([np.ones(len(totals)), rates[list(player_value.FEATURES)]])
    sqrt_weights = np.sqrt(totals.seconds.to_numpy())
    coefs = np.linalg.lstsq(
        design * sqrt_weights[:, None], rates.plus_minus * sqrt_weights
    )[0]
    actual = hostile.query("box_plus_minus_model", PLAYER_SEASON_KEY)
    assert list(actual.box_plus_minus) == pytest.approx(design @ coefs, abs=1e-6)


def test_comparables_are_exact_nearest_neighbours_from_earlier_seasons(hostile):
    profiles = hostile.profiles()
    actual = hostile.query("player_comparables", ["player_id", "place"])
    current = profiles.loc["2025-26"]
    earlier = profiles.query("season < '2025-26'")
    assert len(actual) == 5 * len(current)
    for player_id, features in current.iterrows():
        candidates = earlier[earlier.index.get_level_values("player_id") != player_id]
        expected = np.sort(np.linalg.norm(candidates - features, axis=1))[:5]
        assert list(actual.loc[player_id].distance) == pytest.approx(expected, abs=1e-6)


def test_archetype_clusters_are_compact_and_independent_of_partitioning(spark, hostile):
    profiles = hostile.profiles()
    actual = hostile.query("player_archetypes", PLAYER_SEASON_KEY)
    centroids = profiles.groupby(actual.archetype).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(actual)), actual.archetype]
    assert list(centroids.index) == list(range(6))
    assert list(actual.distance) == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (
        np.square(assigned_distances).sum() <= np.square(profiles.to_numpy()).sum() / 2
    )

    other = Tables(spark.newSession(), hostile.folder)
    other.spark.conf.set("spark.sql.shuffle.partitions", "3")
    assert other.query("player_archetypes", PLAYER_SEASON_KEY).archetype.equals(
        actual.archetype
    )


def test_expected_points_are_calibrated_and_generalise_to_held_out_season(medium):
    predictions = medium.query("expected_points_model")
    training = predictions[~predictions.is_test]
    test = predictions[predictions.is_test]
    for _, group in training.groupby("start_type"):
        if len(group) >= 1000:
            assert group.expected_points.mean() == pytest.approx(
                group.points.mean(), abs=0.015
            )
    baseline_mse = np.square(test.points - training.points.mean()).mean()
    assert np.square(test.points - test.expected_points).mean() <= 1.01 * baseline_mse
    assert (predictions.expected_points >= 0).all()


def test_shot_quality_beats_baseline_log_loss_on_held_out_season(medium):
    shots = medium.query("shot_quality_model")
    (base_rate,) = medium.sql(
        "SELECT avg(2 - kind) AS share FROM read_plays WHERE kind IN (1, 2) AND season <> '2025-26'"
    ).share

    def log_loss(probability):
        return -np.log(np.where(shots.made, probability, 1 - probability)).mean()

    assert log_loss(shots.make_probability) <= 0.985 * log_loss(base_rate)
    assert shots.make_probability.between(0, 1, inclusive="neither").all()


def test_shot_outcome_does_not_leak_into_prediction(spark, tmp_path):
    descriptions = {
        1: "Ay 25' 3PT Jump Shot (3 PTS) (Bee 1 AST)",
        2: "MISS Ay 25' 3PT Jump Shot",
    }
    rows = [
        {
            "game_id": "g",
            "season": "s",
            "eventnum": kind,
            "eventmsgtype": kind,
            "player1_id": 7,
        }
        | {"homedescription": text}
        for kind, text in descriptions.items()
    ]
    shots = shot_quality.extract_shots(
        literal_dataframe(spark, rows, schemas.PLAY_BY_PLAY)
    )
    shot_quality.fit(shots).save(spark, str(tmp_path))
    predictions = shot_quality.predict(shots, LinearModel.load(spark, str(tmp_path)))
    assert [row.make_probability for row in predictions.collect()] == pytest.approx(
        [0.5, 0.5]
    )
    (shooter,) = shot_quality.compute_shot_making(predictions).collect()
    assert shooter[2:] == pytest.approx((2, 1.5, 1.5, 0))


def test_win_probability_has_low_brier_score_and_favours_large_late_leads(medium):
    predictions = medium.query("win_probability_model")
    prob = predictions.home_win_probability
    is_late_lead = (predictions.seconds_left <= 120) & (
        predictions.margin_before.abs() >= 10
    )
    assert (
        np.where(predictions.margin_before > 0, prob, 1 - prob)[is_late_lead].mean()
        >= 0.9
    )
    assert np.square(prob - predictions.home_won).mean() <= 0.21


def test_win_model_is_robust_to_outlier_margin(spark):
    schema = "margin_before int, seconds_left int, home_won boolean"
    outlier = {"margin_before": 9999, "seconds_left": 0, "home_won": False}
    model = win_probability.fit(literal_dataframe(spark, [outlier], schema))
    prior = win_probability.PRIOR_LOG_ODDS_PER_POINT
    assert model.weights["scaled_lead"] == pytest.approx(prior, rel=0.01)


def test_award_candidates_are_ranked_and_winners_have_high_plus_minus(medium):
    actual = medium.query("award_ranking_model", ["league_id", "season", "place"])
    for _, ranking in actual.groupby(level=["league_id", "season"]):
        assert len(ranking) == ranking.player_id.nunique() == 10
        assert ranking.wins_added.is_monotonic_decreasing
    margins = medium.player_seasons().plus_minus
    winners = (
        actual.xs(1, level="place").reset_index().join(margins, on=PLAYER_SEASON_KEY)
    )
    assert winners.plus_minus.mean() > margins.quantile(0.75)


def test_period_and_clutch_splits_sum_to_lineup_totals(spark, folders):
    data = Dataset(spark, folders["small"])
    lineups = pd.DataFrame(
        run_sql(data.folder, load_sql_definitions()["lineup_plus_minus"])
    )
    splits_df = rotations.compute_lineup_splits(
        data.play_by_play, data.box_scores, data.team_games
    )
    totals_df = splits_df.groupBy("context_set").agg(
        F.sum("min_played") * 60, F.sum("plus_minus")
    )
    totals = {context_set: values for context_set, *values in totals_df.collect()}
    expected = pytest.approx([lineups.seconds.sum(), lineups.plus_minus.sum()])
    assert totals["Period"] == expected and totals["Clutch"] == expected


def test_outperforming_lineups_must_exceed_their_season_baseline(spark):
    starters, reserves = "-1-2-3-4-5-", "-6-7-8-9-10-"
    team = {"season": "s", "team_id": 1}
    season_rows = [team | {"group_id": starters, "min_played": 480, "plus_minus": 300}]
    home_rows = [
        team
        | {
            "context_set": "Location",
            "context": "Home",
            "group_id": lineup,
            "min_played": 48,
        }
        | {"plus_minus": margin}
        for lineup, margin in ((starters, 20), (reserves, 10))
    ]
    actual = rotations.find_outperforming_lineups(
        literal_dataframe(spark, home_rows, CONTEXTS_SCHEMA),
        literal_dataframe(spark, season_rows, schemas.LINEUPS),
    )
    assert collect_sorted_tuples(actual, "group_id", "surplus_per_48") == [
        (reserves, 5.0)
    ]


def test_strong_lineup_ranks_above_small_sample_noise(spark):
    noise = np.random.default_rng(0).normal(
        0, rotations.MARGIN_DEVIATION * (4 / 48) ** 0.5, 300
    )
    lineups = [
        ("strong", 240, 150),
        *((f"brief {n}", 4, round(x)) for n, x in enumerate(noise)),
    ]
    context = {
        "season": "s",
        "team_id": 1,
        "context_set": "Location",
        "context": "Home",
    }
    rows = [
        context | dict(zip(("group_id", "min_played", "plus_minus"), lineup))
        for lineup in lineups
    ]
    actual = rotations.find_outperforming_lineups(
        literal_dataframe(spark, rows, CONTEXTS_SCHEMA),
        literal_dataframe(spark, [], schemas.LINEUPS),
    )
    (_, best_id, best_z), (_, _, runner_up_z), _ = collect_sorted_tuples(
        actual, "place", "group_id", "z_score"
    )
    assert best_id == "strong" and best_z > 5 > 3.5 > runner_up_z
