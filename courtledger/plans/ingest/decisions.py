"""Plan the outcome of every pull in a run using the metadata columns of the staged responses.

The plan is checkpointed to shared storage before anything is published. This keeps the written
rows consistent with the completion markers set afterwards, even if data arrives or is lost mid-run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.operators.rows import flag_matches, union_by_name
from courtledger.operators.running import PRECEDING_FRAME
from courtledger.plans.ingest.artifacts import BOX_SCORES, EVENTS, Stage
from courtledger.plans.manifest.backlog import (
    GAMES_DOMAIN,
    LEAGUE_GAME_KEY,
    get_completed_games,
)
from courtledger.plans.manifest.files import MARK_KEY_COLUMNS
from courtledger.plans.payloads.pulls import (
    LEAGUE_SEASON_KEY,
    PULL_KEY,
    get_current_responses,
    get_latest_responses,
)
from courtledger.session import checkpoint_as_table
from courtledger.sources.literals import literal_array

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"
NOT_RUN = "not_run"
LISTED = "listed"

_GAME_KEY = [*LEAGUE_SEASON_KEY, "subject"]
_PULL_COLUMNS = [
    *LEAGUE_SEASON_KEY,
    "domain",
    "mark_key",
    "artifact",
    "outcome",
    "reason",
    "replaces",
]
_STAGE_SCHEMA = (
    "domain string, endpoint string, artifact string, subject string, stage int"
)


def _failure_reason(response_column: str) -> Column:
    return F.when(F.col(response_column).isNull(), "Missing").otherwise(
        F.col(response_column)["reason"]
    )


def _outcome(success_outcome: Column | str) -> Column:
    has_failed = F.col("reason").isNotNull()
    return (
        F.when(F.col("done"), SKIPPED)
        .when(has_failed, FAILED)
        .otherwise(success_outcome)
    )


def _plan_season_pulls(
    seasons: DataFrame, staged: DataFrame, markers: DataFrame, stages: Sequence[Stage]
) -> DataFrame:
    """Plan every stage for each league season. Stages after a blocking failure are not run."""
    indexed_stages = [
        stage._asdict() | {"stage": index} for index, stage in enumerate(stages)
    ]
    pulls = (
        seasons.select(*LEAGUE_SEASON_KEY)
        .distinct()
        .select(
            "*",
            F.inline(
                literal_array(indexed_stages, f"{_STAGE_SCHEMA}, stops_others boolean")
            ),
        )
        .withColumn("mark_key", F.concat_ws(":", "endpoint", "season"))
    )
    tracked_domains = [stage.domain for stage in stages if stage.artifact]
    pulls = flag_matches(
        pulls,
        markers.filter(F.col("domain").isin(tracked_domains)),
        MARK_KEY_COLUMNS,
        "done",
    )
    responses = staged.filter(
        F.col("endpoint").isin([stage.endpoint for stage in stages])
        & F.col("subject").isin([stage.subject for stage in stages])
    )
    response = F.struct("reason", "can_list", "game_ids", "n_rows", "address").alias(
        "response"
    )
    is_listing = F.col("artifact").isNull()
    ignore_failure = F.col("done") | (
        is_listing & F.col("response.can_list").eqNullSafe(True)
    )
    earlier_stages = (
        Window.partitionBy(*LEAGUE_SEASON_KEY)
        .orderBy("stage")
        .rowsBetween(*PRECEDING_FRAME)
    )
    is_blocked = (
        F.count(F.when(F.col("stops_others"), F.col("reason"))).over(earlier_stages) > 0
    )
    stage_outcome = _outcome(F.when(is_listing, LISTED).otherwise(LOADED))
    return checkpoint_as_table(
        pulls.join(
            get_latest_responses(responses, PULL_KEY).select(*PULL_KEY, response),
            PULL_KEY,
            "left",
        )
        .withColumn("reason", F.when(~ignore_failure, _failure_reason("response")))
        .withColumn("outcome", F.when(is_blocked, NOT_RUN).otherwise(stage_outcome))
        .withColumn("reason", F.when(F.col("outcome") == FAILED, F.col("reason")))
        .withColumn("replaces", F.col("outcome") == LOADED)
        .select(
            *_PULL_COLUMNS, "response.n_rows", "response.address", "response.game_ids"
        )
    )


def _plan_game_pulls(
    staged: DataFrame, markers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Plan each listed game's box score and play-by-play pulls. Either both load or neither does."""
    artifacts = (BOX_SCORES, EVENTS)
    outcome = F.col("outcome")
    listed_games = listings.select(
        *LEAGUE_SEASON_KEY, F.explode("game_ids").alias("game_id")
    )
    games = flag_matches(
        listed_games, get_completed_games(markers), LEAGUE_GAME_KEY, "done"
    )
    games = games.withColumnRenamed("game_id", "subject")
    for artifact in artifacts:
        response = F.struct("reason", "n_rows", "address").alias(artifact.name)
        responses = get_current_responses(staged, artifact.endpoint).select(
            *_GAME_KEY, response
        )
        games = games.join(responses, _GAME_KEY, "left")
    first_failure_reason = F.coalesce(
        *(_failure_reason(artifact.name) for artifact in artifacts)
    )
    # Stored rows for a game with no completion marker are left over from an interrupted run. They
    # are deleted once any game in the league season loads, even if this game fails. Each window
    # partition holds only the games listed in one response.
    any_game_loaded = F.bool_or(outcome == LOADED).over(
        Window.partitionBy(*LEAGUE_SEASON_KEY)
    )
    planned_games = checkpoint_as_table(
        games.withColumn("reason", F.when(~F.col("done"), first_failure_reason))
        .withColumn("outcome", _outcome(LOADED))
        .withColumn("replaces", any_game_loaded & (outcome != SKIPPED))
    ).withColumns({"domain": F.lit(GAMES_DOMAIN), "mark_key": F.col("subject")})
    return union_by_name(
        planned_games.withColumn("artifact", F.lit(name)).select(
            *_PULL_COLUMNS, f"{name}.n_rows", f"{name}.address"
        )
        for name in (artifact.name for artifact in artifacts)
    )


def plan_pulls(
    seasons: DataFrame, staged: DataFrame, markers: DataFrame, stages: Sequence[Stage]
) -> DataFrame:
    """Return one row per pull required by the given stages and league seasons, with its ``outcome``.

    ``mark_key`` identifies a pull's completion marker within its ``domain``. Each pull has a target
    ``artifact``, unless it only lists games (outcome ``listed``). A failed pull has a ``reason``; a
    loaded pull adds the ``n_rows`` rows of the response staged at ``address``. ``replaces`` means
    that the pull's existing rows must be deleted.
    """
    season_pulls = _plan_season_pulls(seasons, staged, markers, stages)
    outcome = F.col("outcome")
    pulls = season_pulls.drop("game_ids")
    if any(stage.domain == GAMES_DOMAIN for stage in stages):
        pulls = pulls.unionByName(
            _plan_game_pulls(staged, markers, season_pulls.filter(outcome == LISTED))
        )
    return pulls.withColumn(
        "n_rows", F.when(outcome == LOADED, F.col("n_rows")).otherwise(0)
    )
