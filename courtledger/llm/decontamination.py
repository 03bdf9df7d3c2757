"""Detect benchmark contamination with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, each a set of word shingles at known offsets. A
passage that meets the containment threshold must contain one of the window's rarest shingles, its
*prefix*. Only prefixes are joined with the documents; each match gives a candidate position, which
is verified against the full window. All steps are Spark SQL expressions, and no document text is
shuffled.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.llm.columns import sanitize_text
from courtledger.operators.rows import union_by_name
from courtledger.session import checkpoint_as_table

_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Texts are split into segments of this many words, plus an overlap, to bound the row size.
_SEGMENT_WORDS = 512

# Estimated overhead per word or item id in a broadcast table, excluding the string data.
_BYTES_PER_VALUE = 32


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark passages and flagging contaminated documents.

    A passage matches a window of the same length if at least ``containment_percent`` of the
    window's shingles occur in it at the same offsets; 100 requires an exact match. Windows are
    broadcast in blocks of about ``block_bytes``, and each block costs two scans of the corpus.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    contaminating_percent: int = 5
    block_bytes: int = 64 << 20

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError(
                "A shingle needs at least one word, and must fit into a window."
            )
        if not 0 < self.containment_percent <= 100:
            raise ValueError("containment_percent must be above 0 and at most 100.")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Measure the overlap of each document (doc_id, text) with the benchmark (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased. An
    item shorter than a window yields a single window, and an item with no words yields none.

    The result has doc_id, text_hash, n_words, n_hit (words covered by a matching passage), item_ids
    (matched items, sorted as strings) and contaminated. It has one row per distinct id and text,
    including nulls; a null text has no words. Items with a null id count towards n_hit but are
    omitted from item_ids, which is deduplicated. Other input columns are ignored.
    """
    windows = checkpoint_as_table(_build_benchmark_windows(benchmark, settings))
    values = F.concat("window", "item_ids")
    row_bytes = F.octet_length(F.concat_ws("", values)) + _BYTES_PER_VALUE * F.size(
        values
    )
    total_bytes, shingle_sizes = windows.agg(
        F.sum(row_bytes * F.col("prefix_size")),
        F.collect_set(F.least(F.size("window"), F.lit(settings.shingle_words))),
    ).first()
    doc_shingles = _explode_shingles(docs, sorted(shingle_sizes) or [1], settings)
    n_blocks = math.ceil((total_bytes or 1) / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("window"), F.lit(n_blocks))
    prefixes = (
        _build_prefix_index(windows.filter(block_id == i), doc_shingles, settings)
        for i in range(n_blocks)
    )
    passages = union_by_name(
        checkpoint_as_table(_find_matching_passages(doc_shingles, p, settings))
        for p in prefixes
    )
    return _aggregate_by_document(passages, settings)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all columns."""
    flagged = checkpoint_as_table(
        measure_contamination(docs, benchmark, settings)
        .filter("contaminated")
        .select("doc_id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(flagged["doc_id"]) & (
        F.xxhash64(docs["text"]) == flagged["text_hash"]
    )
    return docs.join(flagged, join_condition, "left_anti")


def _extract_words(col_name: str) -> Column:
    lowercased = F.translate(
        sanitize_text(col_name), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _hash_shingle(words: Column, start: Column, size: int) -> Column:
    """Hash ``size`` words from ``start``, or the remaining words if there are fewer."""
    return F.xxhash64(*[F.get(words, start + i) for i in range(size)])


def _ngram_starts(words: Column, size: int) -> Column:
    """Return the n-gram start offsets; an array shorter than ``size`` counts as one n-gram."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))


def _build_benchmark_windows(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the distinct windows with their item ids, minimum shingle overlap and prefix size."""
    words = F.col("words")
    size = settings.window_words
    windows = F.transform(
        _ngram_starts(words, size), lambda start: F.slice(words, start + 1, size)
    )
    n_shingles = F.size(_ngram_starts(F.col("window"), settings.shingle_words))
    min_overlap = F.ceil(n_shingles * settings.containment_percent / 100)
    return (
        benchmark.select(
            F.col("item_id").cast("string"), _extract_words("text").alias("words")
        )
        .filter(F.size(words) > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumns(
            {"needed": min_overlap, "prefix_size": n_shingles - min_overlap + 1}
        )
    )


def _explode_shingles(
    docs: DataFrame, shingle_sizes: Sequence[int], settings: MatchSettings
) -> DataFrame:
    """Explode documents into one row per shingle, with its segment and position in that segment."""
    words = F.col("words")
    segment_length = _SEGMENT_WORDS + settings.window_words - 1
    segments = F.transform(
        F.sequence(F.lit(0), F.size(words), F.lit(_SEGMENT_WORDS)),
        lambda start: F.slice(words, start + 1, segment_length),
    )
    shingles = [
        _hash_shingle(F.col("segment"), F.col("position"), size)
        for size in shingle_sizes
    ]
    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _extract_words("text").alias("words"),
        )
        .select(
            "doc_id",
            "text_hash",
            F.size(words).cast("bigint").alias("n_words"),
            segments.alias("segments"),
        )
        .select("*", F.posexplode_outer("segments").alias("segment_no", "segment"))
        .select("*", F.posexplode_outer("segment").alias("position", "word"))
        .withColumn(
            "shingle", F.explode(F.array(*shingles)) if shingles[1:] else shingles[0]
        )
        .drop("segments", "word")
    )


def _build_prefix_index(
    windows: DataFrame, doc_shingles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Index each window by its prefix, the shingles with the lowest corpus frequency."""
    window = F.col("window")
    size = settings.shingle_words
    hashes = F.transform(
        _ngram_starts(window, size), lambda start: _hash_shingle(window, start, size)
    )
    window_shingles = windows.select(
        "*", F.posexplode(hashes).alias("offset", "shingle")
    )
    frequencies = (
        doc_shingles.filter(F.col("position") < _SEGMENT_WORDS)
        .join(
            F.broadcast(window_shingles.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
        .groupBy("shingle")
        .count()
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy(window).orderBy("count", "offset")
    )
    return checkpoint_as_table(
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity", rarity_rank)
        .filter((F.col("rarity") <= F.col("prefix_size")) & F.col("count").isNotNull())
        .select(
            F.col("shingle").alias("prefix"), "offset", "window", "item_ids", "needed"
        )
    )


def _find_matching_passages(
    doc_shingles: DataFrame, prefixes: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return matching passages, keeping at least one row per document even if nothing matches."""
    window = F.col("window")
    segment = F.col("segment")
    size = settings.shingle_words
    start = F.col("position") - F.col("offset")
    length = F.size(window)
    in_bounds = (start >= 0) & (start + length <= F.size(segment))
    is_doc_start = (F.col("segment_no") == 0) & (F.coalesce("position", F.lit(0)) == 0)
    candidates = doc_shingles.join(
        F.broadcast(prefixes), (F.col("shingle") == F.col("prefix")) & in_bounds, "left"
    ).filter(window.isNotNull() | is_doc_start)

    words = F.slice(segment, start + 1, length)
    matched_offsets = F.filter(
        _ngram_starts(window, size),
        lambda offset: F.slice(words, offset + 1, size)
        == F.slice(window, offset + 1, size),
    )
    doc_offset = F.col("segment_no") * _SEGMENT_WORDS + start
    passage = F.struct(
        F.sequence(doc_offset, doc_offset + length - 1).alias("places"), "item_ids"
    )
    is_match = window.isNotNull() & (F.size(matched_offsets) >= F.col("needed"))
    return candidates.select(
        "doc_id", "text_hash", "n_words", F.when(is_match, passage).alias("passage")
    )


def _aggregate_by_document(passages: DataFrame, settings: MatchSettings) -> DataFrame:
    def collect_distinct_elements(array_col: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(array_col)))

    n_hit = F.col("n_hit")
    meets_threshold = 100 * n_hit >= settings.contaminating_percent * F.col("n_words")
    return (
        passages.groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.size(collect_distinct_elements("passage.places"))
            .cast("bigint")
            .alias("n_hit"),
            F.sort_array(collect_distinct_elements("passage.item_ids")).alias(
                "item_ids"
            ),
        )
        .withColumn("contaminated", (n_hit > 0) & meets_threshold)
    )
