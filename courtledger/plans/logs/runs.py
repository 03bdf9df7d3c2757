"""Per-run traces and summaries derived from logs. A run's records may span multiple files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.text import extract_group, matches
from courtledger.functions.times import seconds_between
from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.running import (
    RunningAggregate,
    previous_non_null,
    running_count,
    with_running_aggregates,
)
from courtledger.plans.logs.records import (
    LINE_KEY,
    LOG_ORDER,
    find_hot_runs,
    is_warning_or_above,
    parse_records,
)

# Substrings that select the lines included in a trace: requests, warnings and errors.
TRACED_TEXTS = ("GET ", "status=", "WARNING", "ERROR")

RUN_START_PATTERN = r"run\.start subcommand=([^ ]*) season=([^ ]*)"

# Maps each summary metric to the first token of the messages it counts.
COUNTED_TAGS = {
    "games_processed": "job.game_complete",
    "games_failed": "game",
    "pulls_written": "job.wrote",
    "pulls_skipped": "job.skip",
    "retries": "retrying",
}

STALL_SECONDS = 60


def _with_record_gaps(
    records: DataFrame, hot: HotGroups, **running_aggs: RunningAggregate
) -> DataFrame:
    """Add ``gap_seconds``, the time since the previous record in the same run."""
    aggregates = {"previous_at": previous_non_null(F.col("logged_at")), **running_aggs}
    with_previous = with_running_aggregates(
        records.dropna(subset="run_id"), ["run_id"], LOG_ORDER, aggregates, hot=hot
    )
    return with_previous.withColumn(
        "gap_seconds", seconds_between("previous_at", "logged_at")
    )


def build_traces(lines: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return requests, warnings and errors with sequence numbers, for one run or all runs."""
    records = parse_records(lines, containing=TRACED_TEXTS)
    if run_id is not None:
        records = records.filter(F.col("run_id") == run_id)
    running_counts = {
        "seq": running_count(),
        "problems_so_far": running_count(is_warning_or_above()),
    }
    return _with_record_gaps(records, find_hot_runs(lines), **running_counts).select(
        "run_id",
        "seq",
        *LINE_KEY,
        "logged_at",
        "level",
        "message",
        "gap_seconds",
        "problems_so_far",
    )


def summarize_runs(lines: DataFrame, stall_seconds: int = STALL_SECONDS) -> DataFrame:
    """Summarize each run's outcome and activity counts, flagging log gaps over ``stall_seconds``."""
    message, tag = F.col("message"), F.col("tag")
    first_word = F.substring_index(message, " ", 1)
    tagged = parse_records(lines).select(
        "run_id",
        *LOG_ORDER,
        F.when(
            (first_word != "game") | message.contains(" failed: "), first_word
        ).alias("tag"),
        F.when(matches(message, RUN_START_PATTERN), message).alias("start"),
    )
    start_message = F.min_by(
        "start", F.when(F.col("start").isNotNull(), F.struct(*LOG_ORDER))
    )
    outcome = (
        F.when(F.bool_or(tag == "run.failed"), "error")
        .when(F.bool_or(tag == "run.complete"), "success")
        .otherwise("unfinished")
    )
    return (
        _with_record_gaps(tagged, find_hot_runs(lines))
        .groupBy("run_id")
        .agg(
            extract_group(start_message, RUN_START_PATTERN, 1).alias("subcommand"),
            extract_group(start_message, RUN_START_PATTERN, 2).alias("season"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("last_seen_at"),
            outcome.alias("outcome"),
            *(
                F.count_if(tag == token).alias(metric)
                for metric, token in COUNTED_TAGS.items()
            ),
            F.zeroifnull(F.max("gap_seconds")).alias("longest_silence"),
        )
        .withColumn("stalled", F.col("longest_silence") > stall_seconds)
    )


def get_top_failure_suffixes(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent final tokens of game failure lines, including malformed lines."""
    line = F.col("log_line")
    after_game = F.substr(line, F.instr(line, "game ") + len("game "))
    last_word = F.substring_index(F.rtrim(F.translate(line, "\t", " ")), " ", -1)
    order_by = [F.desc("n_lines"), F.asc("last_word")]
    top_suffixes = (
        lines.filter(line.contains("game ") & after_game.contains(" failed"))
        .select(*LINE_KEY, "league_id", last_word.alias("last_word"))
        .distinct()
        .groupBy("last_word")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("league_id").alias("leagues"),
        )
        .orderBy(*order_by)
        .limit(top_n)
    )
    return top_suffixes.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
