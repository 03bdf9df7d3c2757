"""Document scoring by code length under a pretrained PPM model, with a word unigram baseline.

Training counts are stored in tables without pruning. For scoring, the most frequent n-grams and
words (the *head*) are broadcast, which resolves nearly all occurrences without a shuffle. The
rest (the *tail*) are rare by definition, so the joins that look them up have no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import sum_if
from courtledger.llm.batches import (
    chunks,
    to_list_array,
    map_batches,
    map_texts,
    records,
    sum_segments,
)
from courtledger.llm.columns import sanitize_text, with_fields
from courtledger.llm.hashing import WordSpans
from courtledger.llm.ppm import BOUNDARY, Trie, byte_grams
from courtledger.session import checkpoint_as_table

ORDER = 4
HEAD_SIZE = 1 << 20

# Additive smoothing constant for the baseline's word counts.
_SMOOTHING = 0.1

# Each task flushes its partial counts after reading this many bytes.
_COUNT_CHUNK_BYTES = 32 << 20
_CHUNK_BYTES = 1 << 20

_PARTIAL_SCORE_SCHEMA = (
    "n_bytes bigint, log10 double, tail_grams array<bigint>, "
    "n_words bigint, word_log10 double, tail_words array<bigint>"
)


@dataclass(frozen=True)
class CorpusModel:
    """Corpus statistics: byte n-gram counts, their trie, and word counts keyed by 64-bit hash."""

    trie: Trie
    grams: DataFrame
    words: DataFrame
    n_texts: int
    n_words: int
    distinct_words: int

    @property
    def n_tokens(self) -> int:
        """The total word count plus one end-of-text token per text."""
        return self.n_words + self.n_texts


def train(docs: DataFrame, order: int = ORDER) -> CorpusModel:
    """Count the byte n-grams and words in the full ``text`` of every row, including duplicates.

    ASCII letters are lowercased and null text is treated as empty.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {False: _KeyCounter(), True: _KeyCounter()}
        bytes_since_flush = 0
        for texts in chunks(
            (pc.ascii_lower(batch["text"]) for batch in batches), _CHUNK_BYTES
        ):
            counters[False].add(byte_grams(texts, order)[0])
            counters[True].add(WordSpans.of(texts).hashes().view(np.int64))
            bytes_since_flush += texts.nbytes
            if bytes_since_flush >= _COUNT_CHUNK_BYTES:
                yield from (
                    counter.drain(is_word) for is_word, counter in counters.items()
                )
                bytes_since_flush = 0
        yield from (counter.drain(is_word) for is_word, counter in counters.items())

    is_word = F.col("is_word")
    key = F.col("key")
    count = F.col("count")
    counts = checkpoint_as_table(
        docs.select(sanitize_text("text").alias("text"))
        .transform(
            map_batches, count_partition, "is_word boolean, key bigint, count bigint"
        )
        .groupBy(is_word, key)
        .agg(F.sum(count).alias("count"))
    )
    is_end_of_text = ~is_word & (key % 256 == BOUNDARY)
    corpus_stats = counts.agg(
        sum_if(is_end_of_text, "count"), sum_if(is_word, "count"), F.count_if(is_word)
    )
    grams = counts.where(~is_word).select(key.alias("gram"), count)
    words = counts.where(is_word).select(key.alias("word"), count)
    return CorpusModel(Trie.build(grams, order), grams, words, *corpus_stats.first())


def score(docs: DataFrame, model: CorpusModel, head_size: int = HEAD_SIZE) -> DataFrame:
    """Score every (doc_id, text) row, including duplicates and rows with a null ID.

    ``score`` is the PPM log10 probability of the text's bytes and end-of-text symbol, and
    ``bits_per_byte`` is the equivalent code length per predicted symbol. For the baseline,
    ``n_tokens`` counts the words (split on ASCII whitespace) plus one end-of-text token,
    ``n_known`` counts those seen in training, and ``base_score`` is the log10 probability of all
    tokens under the smoothed unigram model.

    ASCII letters are lowercased, null text is treated as empty, and other columns are ignored. A
    model trained on an empty corpus gives all bytes equal probability. ``head_size`` limits the
    broadcast size and does not affect the result.
    """
    partial_scores = checkpoint_as_table(
        with_fields(
            docs.select("doc_id", "text"), _compute_partial_scores(model, head_size)
        )
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    tail_grams = partial_scores.select("row", F.explode("tail_grams").alias("gram"))
    tail_gram_scores = (
        tail_grams.join(
            model.trie.log_probabilities(tail_grams.select("gram").distinct()), "gram"
        )
        .groupBy("row")
        .agg(F.sum("log10").alias("tail_log10"))
    )
    smoothed_log_count = F.log10(F.coalesce("count", F.lit(0)) + _SMOOTHING)
    tail_word_scores = (
        partial_scores.select("row", F.explode("tail_words").alias("word"))
        .join(model.words, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(smoothed_log_count).alias("tail_word_log10"),
            F.count_if(F.isnull("count")).alias("new"),
        )
    )
    combined = partial_scores.join(tail_gram_scores, "row", "left").join(
        tail_word_scores, "row", "left"
    )
    combined = combined.fillna(0, ["tail_log10", "tail_word_log10", "new"])

    has_end_token = int(model.n_texts > 0)
    log_normaliser = np.log10(
        model.n_tokens + _SMOOTHING * (model.distinct_words + has_end_token + 1)
    )
    end_log_count = np.log10(model.n_texts + _SMOOTHING)
    log_count_sum = F.col("word_log10") + F.col("tail_word_log10") + end_log_count
    n_tokens = F.col("n_words") + 1
    log_prob = F.col("log10") + F.col("tail_log10")
    return combined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_words") - F.col("new") + has_end_token).alias("n_known"),
        (log_count_sum - n_tokens * log_normaliser).alias("base_score"),
        log_prob.alias("score"),
        (-log_prob * np.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


class _KeyCounter:
    """A counter for integer keys that buffers partial counts until they outgrow the merged ones."""

    def __init__(self):
        self._parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def add(self, keys: np.ndarray) -> None:
        self._parts.append(np.unique(keys, return_counts=True))
        if sum(len(keys) for keys, _ in self._parts) > 3 * len(self._parts[0][0]):
            self._parts = [self._merged()]

    def drain(self, is_word: bool) -> pa.RecordBatch:
        keys, counts = self._merged()
        self._parts = [(keys[:0], counts[:0])]
        word_flags = np.full(len(keys), is_word)
        return pa.record_batch({"is_word": word_flags, "key": keys, "count": counts})

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*self._parts))
        codes, unique_keys = pd.factorize(keys)
        return unique_keys, np.bincount(codes, counts).astype(np.int64)


class _HeadLookup:
    """An in-memory lookup table of log10 values for the most frequent keys."""

    def __init__(self, keys_and_values: DataFrame):
        keys, values = (
            column.to_numpy() for column in keys_and_values.toArrow().columns
        )
        self._index = pd.Index(keys)
        self._values = np.append(values, 0.0)

    def split(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the sum of matched values and the list of unmatched keys for each segment."""
        indices = self._index.get_indexer(keys)
        missing = np.flatnonzero(indices < 0)
        tail = to_list_array(np.searchsorted(missing, offsets), keys[missing])
        return sum_segments(self._values[indices], offsets), tail


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter by the lowest power-of-two count threshold that keeps at most ``limit`` rows."""
    bit_length = F.length(F.bin("count"))
    cumulative_rows = 0
    for n_bits, n_rows in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.where(bit_length > n_bits)
    return counts


def _compute_partial_scores(model: CorpusModel, head_size: int) -> Column:
    order = model.trie.order
    gram_lookup = _HeadLookup(
        model.trie.log_probabilities(_select_most_frequent(model.grams, head_size))
    )
    smoothed_log_count = F.log10(F.col("count") + _SMOOTHING)
    word_lookup = _HeadLookup(
        _select_most_frequent(model.words, head_size).select("word", smoothed_log_count)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        texts = pc.ascii_lower(texts)
        words, (grams, offsets) = WordSpans.of(texts), byte_grams(texts, order)
        log10, tail_grams = gram_lookup.split(grams, offsets)
        word_log10, tail_words = word_lookup.split(
            words.hashes().view(np.int64), words.offsets
        )
        return records(
            n_bytes=np.diff(offsets) - 1,
            log10=log10,
            tail_grams=tail_grams,
            n_words=words.counts(),
            word_log10=word_log10,
            tail_words=tail_words,
        )

    return map_texts("text", score_batch, _PARTIAL_SCORE_SCHEMA)
