"""Monitoring counter increments for an ingestion run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.labels import label
from courtledger.operators.rows import union_by_name
from courtledger.plans.ingest.artifacts import ALL_DOMAINS, BOX_SCORES
from courtledger.plans.ingest.decisions import FAILED, LOADED
from courtledger.plans.metrics.events import INCREMENT
from courtledger.plans.metrics.registry import GAMES_FAILED, ROWS_WRITTEN, RUNS


def _job_label(job_column: str) -> Column:
    """Build the job label. Dashboards expect ``ingest_DOMAIN`` for a domain's job."""
    name = F.col(job_column)
    return F.when(name == ALL_DOMAINS, name).otherwise(F.concat(F.lit("ingest_"), name))


def _to_counter_rows(
    df: DataFrame, metric: str, amount: Column, **label_values: Column
) -> DataFrame:
    labels = F.array(*(label(name, value) for name, value in label_values.items()))
    return df.select(F.lit(metric), labels, amount).toDF("metric", "labels", "amount")


def build_counter_increments(
    run_id: str, outcomes: DataFrame, pulls: DataFrame | None
) -> DataFrame:
    """Build counter events for outcomes, rows written and failed games, with ``run_id`` as worker."""
    outcome = F.col("outcome")
    artifact = F.col("artifact")
    one = F.lit(1)
    counters = [
        _to_counter_rows(outcomes, RUNS, one, job=_job_label("job"), outcome=outcome)
    ]
    if pulls is not None:
        loaded_pulls = pulls.filter(outcome == LOADED)
        job = _job_label("domain")
        failed_games = pulls.filter((outcome == FAILED) & (artifact == BOX_SCORES.name))
        counters += [
            _to_counter_rows(
                loaded_pulls, ROWS_WRITTEN, F.col("n_rows"), job=job, artifact=artifact
            ),
            _to_counter_rows(failed_games, GAMES_FAILED, one, reason=F.col("reason")),
        ]
    totals = (
        union_by_name(counters)
        .groupBy("metric", "labels")
        .agg(F.sum("amount").alias("amount"))
    )
    return totals.select(
        F.xxhash64(F.lit(run_id), "metric", "labels").alias("event_id"),
        F.lit(run_id).alias("worker"),
        F.current_timestamp().alias("emitted_at"),
        F.current_timestamp().alias("received_at"),
        F.lit(INCREMENT).alias("kind"),
        "metric",
        "labels",
        F.col("amount").cast("double"),
    )
