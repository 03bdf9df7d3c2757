"""Compare prefix-join benchmark decontamination with a brute-force sliding-window search."""

import re

import pytest

from courtledger.llm import definitions, queries
from courtledger.llm.decontamination import (
    MatchSettings,
    measure_contamination,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    run_sql,
    table,
)
from tests.support.tables import assert_same_rows, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
LONG, SHORT = prose(1, 30), prose(2, 7)
BENCHMARK_ITEMS = [
    (9, LONG),
    (10, f"{LONG[:120]} then others"),
    (10, SHORT),
    (11, "two, words"),
    (12, "é"),
    (None, "Same line"),
    (13, None),
    (14, "?!"),
    (15, "la " * 13),
]
TEXTS = [
    *EDGE_CASE_TEXTS[:-1],
    LONG,
    LONG.upper().replace(" ", " -\n"),
    " ".join(LONG.split()[:12]),
    " ".join(reversed(LONG.split())),
    " ".join("changed" if n % 12 == 6 else word for n, word in enumerate(LONG.split())),
    f"{SHORT} {prose(3)} {SHORT}",
    " ".join(SHORT.split()[1:]),
    *(
        f"{prose(4, n_prefix_words)} {LONG}"
        for n_prefix_words in (482, 499, 500, 511, 512, 1020)
    ),
]


def brute_force_contamination(text: str | None, settings: MatchSettings) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def build_ngrams(words: list[str], size: int) -> list[list[str]]:
        return [words[i : i + size] for i in range(max(len(words) - size + 1, 1))]

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        for window in filter(
            None, build_ngrams(tokenize(item_text), settings.window_words)
        ):
            item_shingles = build_ngrams(window, settings.shingle_words)
            for start in range(len(words) - len(window) + 1):
                doc_shingles = build_ngrams(
                    words[start : start + len(window)], settings.shingle_words
                )
                n_matches = sum(
                    left == right for left, right in zip(item_shingles, doc_shingles)
                )
                if 100 * n_matches >= settings.containment_percent * len(item_shingles):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_corpus_contamination_matches_reference_sql(spark, small):
    expected = run_sql(small.folder, definitions.BENCHMARK_CONTAMINATION)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, small.folder), expected)


@pytest.mark.parametrize(
    "matching",
    [
        MatchSettings(),
        MatchSettings(block_bytes=6000),
        MatchSettings(shingle_words=2, containment_percent=70),
    ],
    ids=["exact", "in blocks", "partial"],
)
def test_edge_case_texts_and_items_match_brute_force(spark, matching):
    result_df = measure_contamination(
        documents(spark, TEXTS),
        table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        matching,
    )
    rows = collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert rows == [
        (n, *brute_force_contamination(text, matching)) for n, text in enumerate(TEXTS)
    ]


def test_drops_docs_at_five_percent_overlap_regardless_of_id_or_other_columns(spark):
    at_threshold = f"{SHORT} {prose(5, 133)}"
    below_threshold = f"{SHORT} {prose(5, 134)}"
    very_long_text = f"{EDGE_CASE_TEXTS[-1]} {LONG}"
    clean_rows = [
        (None, None),
        (1, below_threshold),
        (1, below_threshold),
        (2, very_long_text),
    ]
    rows = [
        (*row, "own")
        for row in [
            *clean_rows,
            (1, at_threshold),
            (None, at_threshold),
            (3, at_threshold),
            (3, at_threshold),
        ]
    ]
    docs = table(spark, "doc_id bigint, text string, text_hash string", rows)
    decontaminated_df = drop_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(decontaminated_df) == [
        (*row, "own") for row in clean_rows
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, [LONG])
    benchmark = table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert collect_sorted_tuples(
        measure_contamination(docs, benchmark.limit(0)), "n_words", "n_hit"
    ) == [(30, 0)]
    assert measure_contamination(docs.limit(0), benchmark).isEmpty()
