"""Jobs that fit, save and apply each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.plans.games.possessions import POSSESSION_KEY
from courtledger.plans.models import player_value, shot_quality, styles, win_probability
from courtledger.plans.models.expected_points import ExpectedPointsModel, possessions
from courtledger.plans.players.lines import PLAYER_SEASON_KEY
from courtledger.plans.teams.games import regular_season
from courtledger.session import checkpoint, new_scratch_path
from courtledger.sources.dataset import Dataset
from courtledger.sources.table import publish

CURRENT_SEASON = "2025-26"


def player_comparables(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """For each player in ``season``, find the five most similar earlier seasons by other players."""
    profiles = styles.profiles(regular_season(Dataset(spark, data_dir).box_scores))
    return styles.find_similar_players(profiles, season)


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player seasons into six playing styles."""
    profiles = styles.profiles(regular_season(Dataset(spark, data_dir).box_scores))
    clustered = styles.with_archetypes(profiles)
    centroids = publish(
        styles.compute_centroids(clustered), new_scratch_path(spark, "archetypes")
    )
    return styles.compute_centroid_distances(clustered, centroids)


def box_plus_minus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player season's plus-minus per 36 minutes from its box score rates."""
    box_scores = regular_season(Dataset(spark, data_dir).box_scores)
    rates = checkpoint(player_value.compute_season_rates(box_scores))
    model = player_value.fit_box_plus_minus(rates)
    model.save(spark, new_scratch_path(spark, "box-plus-minus"))
    return rates.select(
        *PLAYER_SEASON_KEY,
        "min_played",
        "plus_minus_per_36",
        model.value().alias("box_plus_minus")
    )


def award_ranking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten MVP candidates in each league season."""
    dataset = Dataset(spark, data_dir)
    box_scores = regular_season(dataset.box_scores)
    team_games = regular_season(dataset.team_games)
    rates = checkpoint(player_value.compute_league_rates(box_scores, team_games))
    model = player_value.fit_box_plus_minus(rates)
    model.save(spark, new_scratch_path(spark, "box-plus-minus"))
    return player_value.rank_award_candidates(rates, team_games, dataset.players, model)


def expected_points_model(
    spark: SparkSession, data_dir: str, test_season: str = CURRENT_SEASON
) -> DataFrame:
    """Predict expected points for every possession, holding the test season out of training."""
    possessions_df = checkpoint(possessions(Dataset(spark, data_dir).play_by_play))
    possessions_df = possessions_df.withColumn(
        "is_test", F.col("season") == test_season
    )
    model_path = new_scratch_path(spark, "expected-points")
    ExpectedPointsModel.fit(possessions_df.filter(~F.col("is_test"))).save(model_path)
    predictions = ExpectedPointsModel.load(spark, model_path).predict(possessions_df)
    return predictions.select(
        *POSSESSION_KEY, "start_type", "is_test", "points", "expected_points"
    )


def _predict_shot_quality(dataset: Dataset, test_season: str) -> DataFrame:
    is_test = F.col("season") == test_season
    model = shot_quality.fit(
        shot_quality.extract_shots(dataset.play_by_play.filter(~is_test))
    )
    model.save(dataset.spark, new_scratch_path(dataset.spark, "shot-quality"))
    return shot_quality.predict(
        shot_quality.extract_shots(dataset.play_by_play.filter(is_test)), model
    )


def shot_quality_model(
    spark: SparkSession, data_dir: str, test_season: str = CURRENT_SEASON
) -> DataFrame:
    """Predict the make probability of each test-season shot, training on the other seasons."""
    return _predict_shot_quality(Dataset(spark, data_dir), test_season).drop("season")


def player_shot_making(
    spark: SparkSession, data_dir: str, test_season: str = CURRENT_SEASON
) -> DataFrame:
    """Compute shot selection and shot making for each shooter in the test season."""
    return shot_quality.compute_shot_making(
        _predict_shot_quality(Dataset(spark, data_dir), test_season)
    )


def win_probability_model(
    spark: SparkSession, data_dir: str, test_season: str = CURRENT_SEASON
) -> DataFrame:
    """Predict the home team's win probability at each test-season event, training on the other seasons."""
    dataset = Dataset(spark, data_dir)
    game_states = checkpoint(
        win_probability.extract_game_states(dataset.play_by_play, dataset.team_games)
    )
    is_test = F.col("season") == test_season
    model = win_probability.fit(game_states.filter(~is_test))
    model.save(spark, new_scratch_path(spark, "win-probability"))
    return win_probability.predict(game_states.filter(is_test), model).drop("season")
