"""Test the divergence-based quality rules against pure-Python metrics and the quality labels."""

import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtledger.llm import queries
from courtledger.llm.quality_rules import (
    LanguageReference,
    QualityThresholds,
    apply_quality_rules,
    fit_references,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    prose,
    table,
    split_words,
)
from tests.support.tables import (
    get_physical_plan,
    read_table_rows,
    collect_sorted_tuples,
)

SCHEMA = "doc_id bigint, text string, lang string"
ENGLISH_REFERENCE = LanguageReference(
    "one", [0, 0.02, 0, 0, 0.03, 0, 0.95], ["the", "of"], [0.2, 0.1, 0.7]
)
GERMAN_REFERENCE = LanguageReference(
    "other", [0, 0.02, 0, 0, 0.03, 0, 0.95], ["der"], [0.3, 0.7]
)


def compute_base_metrics(text: str | None) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def distance(counts: list[int], reference_probs: list[float]) -> float:
    observed_probs = [count / sum(counts) for count in counts]
    pairs = [
        *zip(observed_probs, reference_probs),
        *zip(reference_probs, observed_probs),
    ]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def character_class(character: str) -> int:
    category = unicodedata.category(character)
    groups = [("Lu", "Lt"), ("Lo", "Lm", "M"), "N", "P", ("S", "Z", "C"), "Ll"]
    in_group = [category.startswith(group) for group in groups]
    return 0 if character in "#*$%&|<>" else 1 + in_group.index(True)


def make_text_with_common_words(seed: int, *common_words: str) -> str:
    words = prose(seed, 150).split()
    return " ".join(
        common_words[n % len(common_words)] if n % 10 < 3 else w
        for n, w in enumerate(words)
    )


@pytest.fixture(scope="module")
def judged(spark, small):
    return collect_sorted_by_id(queries.divergence_rules(spark, small.folder))


def test_corpus_base_metrics_match_reference_implementation(judged, small):
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(small.folder, "documents")
    }
    assert len(judged) == len(text_by_id)
    for row in judged:
        assert compute_base_metrics(text_by_id[row["doc_id"]]).items() <= row.items()


def test_distance_rules_reject_low_quality_docs_that_pass_base_rules(judged, small):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small.folder, "labels")
    }
    passing_rows = [row for row in judged if not row["base_failed"]]
    confusion_matrix = Counter(
        (quality_by_id.get(row["doc_id"]), row["kept"]) for row in passing_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    assert not any(row["kept"] for row in judged if row["base_failed"])


def test_computes_edge_case_metrics_without_language_references(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        half_repeated,
        prose(3, 49),
        prose(3, 50),
    ]
    docs = documents(spark, texts).withColumn("lang", F.lit(None))
    for row in collect_sorted_by_id(apply_quality_rules(docs, fit_references(docs))):
        assert compute_base_metrics(row["text"]).items() <= row.items()
        assert row["kept"] != row["base_failed"] and row["class_distance"] is None


def test_distances_match_jensen_shannon_formula(spark):
    text = make_text_with_common_words(1, "the") + " Ünï, 東京 42 €5 <b> é́ 🙂"
    (row,) = collect_sorted_by_id(
        apply_quality_rules(
            table(spark, SCHEMA, [(1, text, "one")]), [ENGLISH_REFERENCE]
        )
    )
    class_counts = Counter(map(character_class, "".join(split_words(text))))
    word_counts = [split_words(text).count("the"), 0]
    expected_class_distance = distance(
        [class_counts[n] for n in range(7)], ENGLISH_REFERENCE.class_shares
    )
    assert row["class_distance"] == pytest.approx(expected_class_distance)
    assert row["word_distance"] == pytest.approx(
        distance([*word_counts, 157 - word_counts[0]], ENGLISH_REFERENCE.shares)
    )


def test_uses_matching_language_reference_or_falls_back_to_nearest(spark):
    text = make_text_with_common_words(1, "der")
    rows = [(1, text, "other"), (2, text, "one"), (3, text, None), (3, text, "new")]
    result_df = apply_quality_rules(
        table(spark, SCHEMA, [*rows, (None, text.upper(), "other")]),
        [ENGLISH_REFERENCE, GERMAN_REFERENCE],
    )
    assert collect_sorted_tuples(result_df, "doc_id", "reference_lang", "kept") == [
        (None, "other", False),
        (1, "other", True),
        (2, "one", False),
        *[(3, "other", True)] * 2,
    ]


def test_short_texts_skip_distance_rules(spark):
    docs = table(
        spark, SCHEMA, [(1, prose(1, 20).upper(), "one"), (2, prose(1, 60), "one")]
    )
    result_df = apply_quality_rules(
        docs, [ENGLISH_REFERENCE], QualityThresholds(min_words=10)
    )
    assert (
        collect_sorted_tuples(result_df, "kept", "word_distance") == [(True, None)] * 2
    )


def test_references_exclude_low_quality_docs_and_break_ties_alphabetically(spark):
    rows = [
        (1, "b a c a b", "xx"),
        (2, "### ### ###", "xx"),
        (3, "d", None),
        (4, None, "yy"),
    ]
    (reference,) = fit_references(
        table(spark, SCHEMA, rows), common_words=2, min_words=1
    )
    assert reference == LanguageReference(
        "xx", [0] * 6 + [1], ("a", "b"), [0.4, 0.4, 0.2]
    )


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    docs = table(
        spark, f"{SCHEMA}, kept string, word string", [(1, "a", "xx", "old", "own")]
    )
    assert collect_sorted_tuples(
        apply_quality_rules(docs, fit_references(docs)), "kept", "word"
    ) == [(False, "own")]
    assert apply_quality_rules(docs.limit(0), fit_references(docs.limit(0))).isEmpty()


def test_quality_rules_run_without_python_udfs_or_shuffles(small):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(apply_quality_rules(small.documents, [ENGLISH_REFERENCE])),
    )
