"""Ingestion orchestration: plan the pulls, write the data, and only then commit to the manifest."""

import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import total, sum_if
from courtledger.plans.ingest.artifacts import (
    ALL_DOMAINS,
    BOX_SCORES,
    DOMAINS,
    EVENTS,
    JOBS,
    filter_by_season,
)
from courtledger.plans.ingest.counters import build_counter_increments
from courtledger.plans.ingest.decisions import (
    FAILED,
    LOADED,
    NOT_RUN,
    SKIPPED,
    plan_pulls,
)
from courtledger.plans.ingest.publishing import publish_pulls
from courtledger.plans.ingest.staging import stage_new_files, stage_unmarked
from courtledger.plans.ingest.warehouse import Warehouse
from courtledger.plans.manifest.files import MARK_KEY_COLUMNS
from courtledger.plans.payloads.pulls import LEAGUE_SEASON_KEY, in_season
from courtledger.session import run_concurrently
from courtledger.sources.landing import LandingZone
from courtledger.sources.literals import literal_dataframe

LOG = logging.getLogger(__name__)

SUCCESS, ERROR = "success", "error"

# Approximate rows per batch. A backlog is written and committed batch by batch, so an
# interruption loses at most one batch of work.
ROWS_PER_STEP = 1_000_000_000

# Reasons are free text, so cap the number of logged groups. The quarantine table has every failure.
_MAX_LOGGED_GROUPS = 200


def _now() -> Column:
    return F.date_trunc("second", F.current_timestamp())


def _is_game_pull() -> Column:
    return F.coalesce(
        F.col("artifact").isin(BOX_SCORES.name, EVENTS.name), F.lit(False)
    )


def _has_failed_stage() -> Column:
    """Return an aggregate that is true if a non-game pull failed. Game failures are non-fatal."""
    return F.bool_or((F.col("outcome") == FAILED) & ~_is_game_pull())


@dataclass(frozen=True)
class IngestRun:
    """An ingestion run over all league seasons, with planned ``pulls`` for one or all domains."""

    warehouse: Warehouse
    job: str
    run_id: str
    pulls: DataFrame
    staged: DataFrame

    @classmethod
    def start(
        cls,
        payloads: LandingZone | DataFrame,
        warehouse: Warehouse,
        job: str = ALL_DOMAINS,
        season: str | None = None,
        run_id: str | None = None,
    ) -> Self:
        """Stage payloads and plan the run against the current manifest, without publishing.

        Landing zone files are read once and stay staged in the warehouse. A payloads DataFrame
        cannot be read incrementally, so every run rescans it.
        """
        manifest = warehouse.manifest.read()
        if isinstance(payloads, LandingZone):
            season_responses = staged = filter_by_season(
                stage_new_files(payloads, f"{warehouse.path}/staged"), season
            )
        else:
            season_responses = in_season(payloads, season)
            staged = stage_unmarked(season_responses, manifest, JOBS[job])
        pulls = plan_pulls(season_responses, staged, manifest, JOBS[job])
        return cls(warehouse, job, run_id or uuid.uuid4().hex, pulls, staged)

    def steps(self, num_batches: int) -> list[Self]:
        """Split the run into batches to be written and committed sequentially.

        Pulls that overwrite the same rows share a batch. Pulls that load nothing go in the first.
        """
        key_hash = F.when(_is_game_pull(), F.xxhash64("mark_key")).otherwise(
            F.xxhash64(*LEAGUE_SEASON_KEY)
        )
        batch_id = F.when(
            F.col("outcome") == LOADED, F.pmod(key_hash, F.lit(num_batches))
        ).otherwise(0)
        return [
            replace(self, pulls=self.pulls.filter(batch_id == i))
            for i in range(num_batches)
        ]

    def write(self) -> None:
        """Publish the new rows. A run interrupted after this point can be safely restarted."""
        publish_pulls(self.pulls, self.staged, self.warehouse)

    def mark(self) -> None:
        """Commit the loaded pulls to the manifest."""
        entries = (
            self.pulls.filter(F.col("outcome") == LOADED)
            .select(*MARK_KEY_COLUMNS)
            .distinct()
        )
        self.warehouse.manifest.append(entries.withColumn("completed_at", _now()))

    def settle(self) -> None:
        """Quarantine failed pulls and record the run's outcomes and counters."""
        loaded, failed = (
            self.pulls.filter(F.col("outcome") == outcome)
            for outcome in (LOADED, FAILED)
        )
        failures = failed.select(
            *LEAGUE_SEASON_KEY, "domain", "mark_key", "reason"
        ).distinct()
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.quarantine.replace(failures, clearing=loaded),
            lambda: _record_run(
                self.warehouse, self.run_id, self.outcomes(), self.pulls
            ),
            self._log_tally,
        )

    @cached_property
    def tally(self) -> Sequence[Row]:
        """``n_pulls`` and ``n_rows`` by domain, artifact, outcome and the most frequent reasons."""
        groups = self.pulls.groupBy("domain", "artifact", "outcome", "reason")
        counts = groups.agg(
            F.count("*").alias("n_pulls"), F.sum("n_rows").alias("n_rows")
        )
        return counts.orderBy(F.isnotnull("reason"), F.desc("n_pulls")).take(
            _MAX_LOGGED_GROUPS
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome (``success`` or ``error``) and rows written per league season."""
        run_columns = [F.lit(self.run_id).alias("run_id"), F.lit(self.job).alias("job")]
        return self.pulls.groupBy(*run_columns, *LEAGUE_SEASON_KEY).agg(
            F.when(_has_failed_stage(), ERROR).otherwise(SUCCESS).alias("outcome"),
            F.sum("n_rows").alias("rows_written"),
        )

    def domain_report(self) -> DataFrame:
        """Return ``step``, ``outcome`` and ``rows_written`` per league season and domain.

        The outcome is ``failed``, ``not_run`` if an earlier domain failed, ``skipped`` if every
        pull was already in the manifest, or ``success``.
        """
        was_attempted = F.col("outcome").isin(LOADED, FAILED)
        outcome = (
            F.when(_has_failed_stage(), FAILED)
            .when(F.bool_or(F.col("outcome") == NOT_RUN), NOT_RUN)
            .when(F.bool_or(was_attempted), SUCCESS)
            .otherwise(SKIPPED)
        )
        return self.pulls.groupBy(*LEAGUE_SEASON_KEY, "domain").agg(
            F.array_position(F.lit(list(DOMAINS)), F.col("domain"))
            .cast("int")
            .alias("step"),
            outcome.alias("outcome"),
            F.sum("n_rows").alias("rows_written"),
        )

    def game_report(self) -> DataFrame:
        """Return the outcome, failure reason (if any) and rows written for each listed game."""
        artifact = F.col("artifact")
        return (
            self.pulls.filter(_is_game_pull())
            .groupBy(
                *LEAGUE_SEASON_KEY,
                F.col("mark_key").alias("game_id"),
                "outcome",
                "reason",
            )
            .agg(
                sum_if(artifact == BOX_SCORES.name, "n_rows").alias("box_rows"),
                sum_if(artifact == EVENTS.name, "n_rows").alias("event_rows"),
            )
        )

    def _log_tally(self) -> None:
        for group in self.tally:
            fields = (
                f"{name}={value}"
                for name, value in group.asDict().items()
                if value is not None
            )
            level = logging.WARNING if group.outcome == FAILED else logging.INFO
            LOG.log(level, "job.complete %s", " ".join(fields))


def _record_run(
    warehouse: Warehouse, run_id: str, outcomes: DataFrame, pulls: DataFrame | None
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.runs.replace(outcomes.withColumn("finished_at", _now())),
        lambda: warehouse.metric_events.replace(
            build_counter_increments(run_id, outcomes, pulls)
        ),
    )


def ingest(
    payloads: LandingZone | DataFrame,
    warehouse: Warehouse,
    job: str = ALL_DOMAINS,
    season: str | None = None,
    run_id: str | None = None,
    rows_per_step: int = ROWS_PER_STEP,
) -> IngestRun:
    """Ingest one or all domains for one or all seasons, skipping pulls already in the manifest.

    A run that crashes is recorded and counted as one error per league season, or as a single
    error if its league seasons were not yet known.
    """
    if job not in JOBS:
        raise ValueError(f"Unknown job {job!r}; choose from {list(JOBS)}.")
    run_id = run_id or uuid.uuid4().hex
    run_record = {"run_id": run_id, "job": job}
    pending_outcomes = literal_dataframe(
        warehouse.spark, [run_record], warehouse.runs.schema
    )
    try:
        run = IngestRun.start(payloads, warehouse, job, season, run_id)
        pending_outcomes = run.outcomes()
        (n_rows,) = run.pulls.agg(total("n_rows")).first()
        *earlier_batches, last_batch = run.steps(math.ceil(n_rows / rows_per_step) or 1)
        for batch in earlier_batches:
            batch.write()
            batch.mark()
        last_batch.write()
        run_concurrently(warehouse.spark, last_batch.mark, run.settle)
    except Exception:
        error_columns = {
            "outcome": F.lit(ERROR),
            "rows_written": F.lit(None).cast("bigint"),
        }
        _record_run(
            warehouse, run_id, pending_outcomes.withColumns(error_columns), None
        )
        raise
    return run
