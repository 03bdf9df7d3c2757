"""Test PPM scoring against a reference model that trains and scores one byte at a time."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from courtledger.llm import lm_scoring, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    table,
    split_words,
)
from tests.support.tables import (
    assert_same_rows,
    data_folder,
    read_table_rows,
    collect_sorted_tuples,
)

END_MARKER = b"\xff"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.contexts = defaultdict(Counter)
        self.tokens = Counter(token for text in texts for token in self.tokens_of(text))
        for text in texts:
            for context, symbol in self.steps(text):
                for backoff in range(order + 1):
                    self.contexts[context[backoff:]][symbol] += 1

    def tokens_of(self, text: str | None) -> list:
        return [*split_words(ascii_lower(text)), END_MARKER]

    def steps(self, text: str | None):
        padded = END_MARKER * self.order + ascii_lower(text).encode() + END_MARKER
        return (
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        )

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            context_counts = self.contexts.get(context[backoff:], {})
            counts = {
                byte: n for byte, n in context_counts.items() if byte not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def scores(self, text: str | None) -> dict:
        counts = [self.tokens[token] for token in self.tokens_of(text)]
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        log_probs = [math.log10(self.probability(*step)) for step in self.steps(text)]
        return {
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "train_tokens": self.tokens.total(),
            "base_score": sum(
                math.log10((count + 0.1) / smoothed_total) for count in counts
            ),
            "score": sum(log_probs),
            "bits_per_byte": -sum(log_probs) / len(log_probs) / math.log10(2),
        }


def test_corpus_scores_match_reference_model(spark):
    folder = data_folder("sf0.001")
    docs = read_table_rows(folder, "documents")
    for doc in docs:
        doc["held_out"] = zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0
    model = ReferenceModel(
        [doc["text"] for doc in docs if not doc["held_out"]], lm_scoring.ORDER
    )
    expected = [doc | model.scores(doc["text"]) for doc in docs]
    assert_same_rows(queries.ppm_scores(spark, folder), expected)


@pytest.mark.parametrize("order, head_size", [(0, 1000), (2, 40), (6, 0)])
def test_edge_case_scores_match_reference_regardless_of_broadcast_size(
    spark, order, head_size
):
    train_texts = [*EDGE_CASE_TEXTS[:6], prose(1, 300), prose(1, 300), "z" * 300_000]
    texts = [*EDGE_CASE_TEXTS[:-1], prose(1, 40), prose(2, 40, "aeixyz")]
    model = lm_scoring.train(documents(spark, train_texts), order)
    rows = [(None if n % 2 else 1, text, "own") for n, text in enumerate(texts)]
    docs = table(spark, "doc_id bigint, text string, score string", rows)
    reference_model = ReferenceModel(train_texts, order)
    expected = [
        {"doc_id": doc_id} | reference_model.scores(text) for doc_id, text, _ in rows
    ]
    assert_same_rows(lm_scoring.score(docs, model, head_size), expected)


def test_probabilities_sum_to_one_for_each_context(spark):
    trie = lm_scoring.train(documents(spark, ["abracadabra", "a cab"]), order=2).trie
    contexts = [
        int.from_bytes(context)
        for context in (b"ab", b"ra", b"xa", b"xy", END_MARKER * 2)
    ]
    ngrams_df = table(
        spark,
        "gram bigint",
        [(c << 8 | byte,) for c in contexts for byte in range(256)],
    )
    log_probs_by_context = trie.log_probabilities(ngrams_df).groupBy(
        F.shiftright("gram", 8)
    )
    totals_df = log_probs_by_context.agg(F.sum(10 ** F.col("log10")).alias("total"))
    assert [
        total for (total,) in collect_sorted_tuples(totals_df, "total")
    ] == pytest.approx([1] * 5)


def test_handles_empty_tables(spark):
    docs = documents(spark, ["ab"])
    model = lm_scoring.train(docs.limit(0))
    uniform_scores = {"doc_id": 0} | ReferenceModel([], 1).scores("ab")
    assert_same_rows(lm_scoring.score(docs, model), [uniform_scores])
    assert lm_scoring.score(docs.limit(0), model).isEmpty()
