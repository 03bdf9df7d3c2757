"""Command-line interface. Commands exit with status 1 if they detect a problem."""

import argparse
import inspect
import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from courtledger.catalog import get_named_queries
from courtledger.plans.ingest import dashboard
from courtledger.plans.ingest.adoption import adopt
from courtledger.plans.ingest.artifacts import ARTIFACTS, JOBS
from courtledger.plans.ingest.csv_folder import CsvFolder
from courtledger.plans.ingest.run import ERROR, ROWS_PER_STEP, ingest
from courtledger.plans.ingest.warehouse import Warehouse
from courtledger.plans.logs.records import RUN_PREFIX
from courtledger.plans.manifest.maintenance import drop_domains
from courtledger.plans.manifest.readiness import check_readiness
from courtledger.plans.metrics.exposition import write_snapshot
from courtledger.session import build_session
from courtledger.sources import schemas
from courtledger.sources.csv_artifacts import CsvArtifacts
from courtledger.sources.dataset import Dataset
from courtledger.sources.landing import LandingZone
from courtledger.sources.versions import VersionedFolder
from courtledger.streaming.box_scores import LiveBoxScores
from courtledger.streaming.counter_windows import CounterWindows
from courtledger.streaming.game_completion import GameCompletion
from courtledger.streaming.run_activity import RunActivity

LOG = logging.getLogger(__name__)

STREAM_JOBS = {
    "box_scores": LiveBoxScores,
    "game_completion": GameCompletion,
    "counter_windows": CounterWindows,
    "run_activity": RunActivity,
}

Arguments = argparse.Namespace


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _run_ingest(args: Arguments) -> bool:
    """Ingest responses for one or all domains from the landing zone into a warehouse."""
    warehouse = Warehouse(_spark(), args.warehouse)
    landing = LandingZone(_spark(), args.landing, schemas.PAYLOADS, args.format)
    log_context = f"subcommand={args.job} season={args.season or 'all'}"
    LOG.info("run.start %s", log_context)
    try:
        run = ingest(
            landing, warehouse, args.job, args.season, args.run_id, args.rows_per_step
        )
    except Exception:
        LOG.exception("run.failed %s", log_context)
        return False
    if error_count := run.outcomes().filter(F.col("outcome") == ERROR).count():
        LOG.error("run.failed %s league_seasons=%d", log_context, error_count)
        return False
    LOG.info("run.complete %s", log_context)
    return True


def _run_dashboard(args: Arguments) -> bool:
    """Load the season tables into a warehouse, and publish the player dashboard there."""
    landing = LandingZone(_spark(), args.landing, schemas.PAYLOADS, args.format)
    dashboard.refresh(
        landing, Warehouse(_spark(), args.warehouse), args.season, args.run_id
    ).show()
    return True


def _run_bootstrap(args: Arguments) -> bool:
    """Bootstrap a new warehouse from a directory of CSV artifacts or input tables."""
    warehouse = Warehouse(_spark(), args.warehouse)
    if warehouse.manifest.exists():
        LOG.error(
            "%s is in use; only a new warehouse can adopt anything.", args.warehouse
        )
        return False
    if args.csv or args.league is not None:
        return not adopt(
            CsvFolder(_spark(), args.source, args.league), warehouse
        ).faults
    return not adopt(Dataset(_spark(), args.source), warehouse).faults


def _run_reset(args: Arguments) -> bool:
    """Remove domains from a warehouse's manifest so that they are reloaded."""
    manifest = Warehouse(_spark(), args.warehouse).manifest
    manifest.overwrite(drop_domains(manifest.read(), None if args.all else args.domain))
    return True


def _run_compact(args: Arguments) -> bool:
    """Compact each warehouse table into a single version."""
    Warehouse(_spark(), args.warehouse).compact()
    return True


def _run_export(args: Arguments) -> bool:
    """Export warehouse tables as flat CSV artifacts and print their paths."""
    warehouse = Warehouse(_spark(), args.warehouse)
    exports = CsvArtifacts(_spark(), args.output)
    for name in args.artifact or ARTIFACTS:
        print(warehouse.export(ARTIFACTS[name], exports))
    return True


def _run_readiness_check(args: Arguments) -> bool:
    """Check that the output is writable and that every league's load can resume."""
    readiness = check_readiness(
        Dataset(_spark(), args.data).checkpoint_files, args.output
    )
    print(f"output_writable={readiness.output_writable}")
    print(f"leagues_not_ready={readiness.leagues_not_ready().count()}")
    return readiness.is_ready()


def _run_metrics(args: Arguments) -> bool:
    """Write a metrics snapshot in the Prometheus text exposition format and print its path."""
    if args.data:
        events = Dataset(_spark(), args.data).metric_events
    else:
        events = Warehouse(_spark(), args.warehouse).metric_events.read()
    write_snapshot(events, args.output)
    print(VersionedFolder(_spark(), args.output).current_path())
    return True


def _run_stream(args: Arguments) -> bool:
    """Run a streaming job on new files in a landing zone, once or continuously."""
    job = STREAM_JOBS[args.job](_spark(), args.output)
    job.follow(LandingZone(_spark(), args.landing, job.SCHEMA, args.format), args.every)
    return True


def _run_query(args: Arguments) -> bool:
    """Run a named query on a directory of tables; write its result or show the first rows."""
    result = get_named_queries()[args.name](_spark(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return True


def _list_queries(_: Arguments) -> bool:
    """List the named queries."""
    for name, query in sorted(get_named_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("courtledger", description=__doc__)
    parser.add_argument(
        "--run-id", default=uuid.uuid4().hex, help="names the run in its log"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, action: Callable[[Arguments], bool], *paths: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        if "landing" in paths:
            command.add_argument(
                "--format", choices=("json", "parquet"), default="json"
            )
        return command

    ingest_cmd = add("ingest", _run_ingest, "landing", "warehouse")
    ingest_cmd.add_argument("job", choices=JOBS)
    ingest_cmd.add_argument(
        "--rows-per-step", type=int, default=ROWS_PER_STEP, help="between commits"
    )
    for command in (
        ingest_cmd,
        add("dashboard", _run_dashboard, "landing", "warehouse"),
    ):
        command.add_argument(
            "--season", help="such as 2025-26; all seasons if left out"
        )

    adopt_cmd = add("adopt", _run_bootstrap, "source", "warehouse")
    adopt_cmd.add_argument(
        "--csv", action="store_true", help="the source holds CSV artifacts"
    )
    adopt_cmd.add_argument(
        "--league", type=int, help="the source holds this league's CSV artifacts"
    )

    reset_group = add("reset", _run_reset, "warehouse").add_mutually_exclusive_group(
        required=True
    )
    reset_group.add_argument("--domain", action="append")
    reset_group.add_argument("--all", action="store_true")

    export_cmd = add("export", _run_export, "warehouse", "output")
    export_cmd.add_argument(
        "--artifact", action="append", choices=ARTIFACTS, help="all if left out"
    )

    metrics_group = add("metrics", _run_metrics, "output").add_mutually_exclusive_group(
        required=True
    )
    metrics_group.add_argument(
        "--warehouse", metavar="PATH", help="expose the counters of its runs"
    )
    metrics_group.add_argument(
        "--data", metavar="PATH", help="expose its table metric_events"
    )

    follow_cmd = add("follow", _run_stream, "landing", "output")
    follow_cmd.add_argument("job", choices=STREAM_JOBS)
    follow_cmd.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )

    query_cmd = add("query", _run_query, "data")
    query_cmd.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_cmd.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )

    add("compact", _run_compact, "warehouse")
    add("ready", _run_readiness_check, "data", "output")
    add("list", _list_queries)
    return parser


def build_log_formatter(run_id: str) -> logging.Formatter:
    """Build a formatter that emits records in the format parsed by the log reports."""
    formatter = logging.Formatter(
        f"%(asctime)s %(levelname)s {RUN_PREFIX}%(run_id)s %(name)s %(message)s",
        datefmt="%Y-%m-%dT%H:%M:%S",
        defaults={"run_id": run_id},
    )
    formatter.converter = time.gmtime
    return formatter


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    handler = logging.StreamHandler()
    handler.setFormatter(build_log_formatter(args.run_id))
    logging.basicConfig(handlers=[handler])
    logging.getLogger(__package__).setLevel(logging.INFO)
    return 0 if args.action(args) else 1
