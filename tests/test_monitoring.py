"""Tests for the side outputs of the metric and log jobs, using synthetic events and log lines."""

import math

from courtledger.plans.logs.records import publish_records
from courtledger.plans.logs.runs import build_traces
from courtledger.plans.metrics import alerts, events, exposition, registry
from courtledger.sources import schemas
from courtledger.sources.literals import literal_dataframe
from courtledger.sources.table import Table
from tests.support.made_up import (
    timestamp_at,
    make_log_df,
    make_metric_event,
    metric_events,
    make_log_record,
)
from tests.support.tables import collect_sorted_tuples


def test_snapshot_text_is_in_exposition_order(spark, tmp_path):
    events_df = metric_events(
        spark,
        make_metric_event("zebras_total", 2.5),
        make_metric_event(registry.REQUESTS, 2, endpoint="b"),
        make_metric_event(registry.REQUESTS, 1, endpoint='a"'),
        *(
            make_metric_event("a_seconds", duration, "observe", zone="x")
            for duration in (0.005, 0.495, 11.5)
        ),
    )
    exposition.write_snapshot(events_df, str(tmp_path))
    text = "".join(file.read_text() for file in sorted(tmp_path.rglob("part-*")))
    lines = text.splitlines()

    counters = [*registry.COUNTERS, "zebras_total"]
    histograms = ["a_seconds", *registry.HISTOGRAMS]
    assert [line for line in lines if line.startswith("# TYPE")] == [
        *(f"# TYPE {name} counter" for name in sorted(counters)),
        *(f"# TYPE {name} histogram" for name in sorted(histograms)),
    ]
    assert [line for line in lines if registry.REQUESTS in line] == [
        f"# HELP api_requests_total {registry.COUNTERS[registry.REQUESTS]}",
        "# TYPE api_requests_total counter",
        r'api_requests_total{endpoint="a\""} 1',
        'api_requests_total{endpoint="b"} 2',
    ]
    bucket_counts = zip(registry.BUCKET_BOUNDS, [1] * 6 + [2] * 5 + [3])
    assert [line for line in lines if line.startswith("a_seconds")] == [
        *(
            f'a_seconds_bucket{{le="{bound}",zone="x"}} {count}'
            for bound, count in bucket_counts
        ),
        'a_seconds_sum{zone="x"} 12',
        'a_seconds_count{zone="x"} 3',
    ]
    assert {
        "zebras_total 2.5",
        "job_runs_total 0",
        "job_duration_seconds_count 0",
    } <= set(lines)


def test_rejected_increments_include_reason(spark):
    invalid = [
        make_metric_event("1st", 1),
        *(make_metric_event("ok", x) for x in (None, math.nan, -1)),
    ]
    rejected_df = events.rejected_increments(
        metric_events(spark, make_metric_event("ok", 0), *invalid, *invalid)
    )
    reasons = [
        reason for _, reason in collect_sorted_tuples(rejected_df, "event_id", "reason")
    ]
    assert reasons == ["invalid_name", "no_amount", "not_finite", "negative"]


def test_lookup_requires_exact_label_match(spark):
    events_df = metric_events(
        spark,
        make_metric_event("m", 2, a="1", b="x"),
        make_metric_event("m", 0.5, "observe", a="1"),
    )
    series = [("m", {"b": "x", "a": 1}), ("m", {"a": 1}), ("m", {})]

    def get_totals(kind):
        return dict(
            collect_sorted_tuples(
                events.lookup_totals(events_df, series, kind), "label_text", "total"
            )
        )

    assert get_totals("inc") == {'{a="1",b="x"}': 2, '{a="1"}': 0, "": 0}
    assert get_totals("observe") == {'{a="1",b="x"}': 0, '{a="1"}': 0.5, "": 0}


def test_records_are_partitioned_by_date_and_orphan_lines_quarantined(spark, tmp_path):
    log_df = make_log_df(
        spark,
        "tail of a traceback",
        make_log_record(0, "boom"),
        "",
        "  why",
        make_log_record(1, ""),
    )
    records_df = publish_records(log_df.union(log_df), str(tmp_path))
    assert collect_sorted_tuples(
        records_df, "line_no", "message", "extra_lines", "detail"
    ) == [
        (2, "boom", 2, "\n  why"),
        (5, "", 0, None),
    ]
    assert list(tmp_path.glob("records/**/log_date=2026-04-13/*.parquet"))
    orphans_df = Table(spark, f"{tmp_path}/orphan_lines").read()
    assert collect_sorted_tuples(orphans_df, "line_no", "log_line") == [
        (1, "tail of a traceback")
    ]


def test_run_trace_spans_rotated_log_files(spark):
    older_df = make_log_df(
        spark,
        make_log_record(0, "GET a"),
        make_log_record(1, "GET b", run="r2"),
        make_log_record(2, "quiet"),
    )
    newer_df = make_log_df(
        spark, make_log_record(9, "gave up", level="ERROR"), log_id=0
    )
    trace_df = build_traces(newer_df.union(older_df), run_id="r1")
    assert collect_sorted_tuples(
        trace_df, "seq", "message", "gap_seconds", "problems_so_far"
    ) == [
        (1, "GET a", None, 0),
        (2, "gave up", 9, 1),
    ]


def test_alerts_fire_and_clear_for_counter_increases_of_any_magnitude(spark):
    def make_samples(worker, metric, *readings):
        series = dict.fromkeys(("endpoint", "reason", "job", "artifact", "outcome"), "")
        series |= {"worker": worker, "metric": metric}
        times = (
            timestamp_at(second) + "Z" for second in (21_000, 21_590, 21_650, 25_200)
        )
        return [
            series | {"scraped_at": time, "reading": x}
            for time, x in zip(times, readings)
        ]

    samples = [
        *make_samples("huge", registry.REQUEST_FAILURES, 0, 1e26),
        *make_samples("tiny", registry.REQUEST_FAILURES, 0, 1e-10),
        *make_samples("games", registry.GAMES_FAILED, 0, 1e300, 10, 10),
        *make_samples("retries", registry.RETRIES, 0, 1e30, 1e30),
        *make_samples("retries", registry.REQUESTS, 0, 4e30, 6e30),
    ]
    alerts_df = alerts.evaluate_alerts(
        literal_dataframe(spark, samples, schemas.METRIC_SAMPLES)
    )
    flags = ("permanent_failure", "games_failing", "retry_pressure")
    assert [
        any(row[2:])
        for row in collect_sorted_tuples(alerts_df, "worker", "scraped_at", *flags)
    ] == [
        *(False, True, True, False),
        *(False, True),
        *(False, True, False),
        *(False, True),
    ]
