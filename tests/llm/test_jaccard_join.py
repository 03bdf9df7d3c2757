"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtledger.llm import components, definitions, jaccard_join, queries
from courtledger.llm.components import find_connected_components
from courtledger.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from courtledger.llm.shingle_sets import SimilaritySettings, signatures
from courtledger.llm.tiles import Tile
from courtledger.session import SHUFFLE_CLEANUP, checkpoint_as_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    run_sql,
    table,
    split_words,
)
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)


def brute_force_jaccard_join(
    texts: list[str | None], similarity: SimilaritySettings
) -> list[tuple]:
    size, shingle_sets = similarity.shingle_words, []
    for words in (split_words(ascii_lower(text)) for text in texts):
        starts = range(max(len(words) - size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + size]) for start in starts})

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        )

    adjacency = [
        [n for n, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    roots, prev_roots = list(range(len(shingle_sets))), None
    while roots != prev_roots:
        prev_roots = roots
        roots = [
            min(prev_roots[m] for m in [n, *neighbors])
            for n, neighbors in enumerate(adjacency)
        ]
    return [
        (n, len(shingle_sets[n]), roots[n], max(len(adjacency[n]) - 1, 0))
        for n in range(len(shingle_sets))
    ]


def make_near_duplicate_chains(seed: int, n_words: int, count: int) -> list[str]:
    """Generate chains of near-duplicate texts, each a small edit of an earlier one."""
    rng = random.Random(seed)
    texts = [prose(seed, n_words).split()]
    while len(texts) < count:
        words = list(rng.choice(texts[-3:]))
        edit_pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
        new_words = prose(
            rng.getrandbits(32), rng.randint(0, 1 + n_words // 12)
        ).split()
        words[edit_pos : edit_pos + rng.randint(0, n_words // 12)] = new_words
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.fixture
def steps(monkeypatch) -> list[tuple]:
    """Record the physical plan and resulting DataFrame of every checkpoint in the join."""
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append((get_physical_plan(df), checkpoint_as_table(df)))
        return checkpoints[-1][1]

    for module in (components, jaccard_join):
        monkeypatch.setattr(module, "checkpoint_as_table", record_checkpoint)
    return checkpoints


def test_document_and_edge_tables_are_never_broadcast(spark, steps):
    broadcast_spark = spark.newSession()
    broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(1 << 62))
    rows = list(enumerate(make_near_duplicate_chains(0, 66, 20)))
    deduplicated_df = drop_near_duplicates(
        table(broadcast_spark, "doc_id bigint, text string", [rows[0], *rows])
    )
    plans = "".join([get_physical_plan(deduplicated_df), *(plan for plan, _ in steps)])
    join_keys = re.findall(r"BroadcastHashJoin \[.*?\], \[([a-z]+)", plans)
    assert set(join_keys) == {
        "number",
        "block",
    }, "only bitmaps and one row for each large block"
    assert broadcast_spark.conf.get(SHUFFLE_CLEANUP, None) is None


def test_shared_boilerplate_does_not_merge_unrelated_pairs_into_one_block(spark, steps):
    texts = [f"{prose(0, 25)} {prose(1 + n // 2, 100)} ending{n}" for n in range(200)]
    result_df = find_near_duplicates(documents(spark, texts))
    expected = [(n, n - n % 2) for n in range(200)]
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == expected
    blocks_df = next(df for _, df in steps if "block" in df.columns)
    assert collect_sorted_tuples(blocks_df, "doc_id", "block") == expected


def test_corpus_components_match_reference_sql(spark, small):
    expected = run_sql(small.folder, definitions.JACCARD_COMPONENTS)
    assert_same_rows(queries.jaccard_components(spark, small.folder), expected)


@pytest.mark.parametrize(
    "similarity, cell_sets", [(SimilaritySettings(), 2), (SimilaritySettings(1, 51), 8)]
)
def test_matches_brute_force_across_bands_cells_cores_and_hot_signatures(
    splitting_spark, similarity, cell_sets
):
    texts = [
        text
        for n in (3, 9, 33, 66, 130, 500)
        for text in make_near_duplicate_chains(n, n, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        "two  words\n",
    ]
    texts += [f"{prose(1, 12)} ending{n}" for n in range(150)]
    texts += [f"{prose(2, 100)} {prose(n // 2 + 900, n % 50 // 2)}" for n in range(120)]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(splitting_spark, texts), similarity, cell_sets
    )
    assert collect_sorted_tuples(result_df) == brute_force_jaccard_join(
        texts, similarity
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    count = 60_000
    text = F.concat(F.lit(prose(1, 40) + " "), F.col("id"))
    result_df = find_near_duplicates(
        spark.range(count).select("id", text).toDF("doc_id", "text")
    )
    assert collect_sorted_tuples(
        result_df.groupBy("component_id", "n_links").count()
    ) == [(0, count - 1, count)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 600), st.integers(30, 100), st.floats(0, 1), st.integers(0, 1 << 30)
)
def test_sets_at_threshold_share_enough_signatures_and_fall_in_adjacent_bands(
    overlap, percent, split_ratio, seed
):
    similarity = SimilaritySettings(percent=percent)
    union = np.random.default_rng(seed).integers(
        1 << 64, size=overlap * 100 // percent, dtype="u8"
    )
    n_left_only = round(split_ratio * (len(union) - overlap))
    pair = np.sort(union[: overlap + n_left_only]), np.sort(union[n_left_only:])
    assert similarity.holds(overlap, *map(len, pair))
    (left_sigs, left_min_matches), (right_sigs, right_min_matches) = (
        signatures(shingles, similarity) for shingles in pair
    )
    assert len(np.intersect1d(left_sigs, right_sigs)) >= max(
        left_min_matches, right_min_matches
    )
    bands = np.searchsorted(
        similarity.band_starts, [len(shingles) for shingles in pair], "right"
    )
    assert np.ptp(bands) <= 1


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.integers(-90, 90), min_size=1, max_size=70), min_size=2, max_size=6
    )
)
def test_bitmaps_give_upper_bound_on_exact_overlaps(sets):
    tile = Tile(pa.array(map(sorted, sets)))
    candidates = np.arange(1, len(sets))
    exact_overlaps = [len(sets[0] & other) for other in sets[1:]]
    assert list(tile.overlaps(0, candidates)) == exact_overlaps
    assert all(tile.overlap_bounds(0, candidates) >= exact_overlaps)


def test_bitmap_filter_prunes_unrelated_sets():
    sets = np.sort(np.random.default_rng(0).integers(-1 << 62, 1 << 62, (50, 400)))
    bounds = Tile(pa.array(list(sets))).overlap_bounds(0, np.arange(1, 50))
    assert not SimilaritySettings().holds(bounds, 400, 400).any()


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (7, 7),
        (None, 500),
    ]
    assert collect_sorted_tuples(
        find_connected_components(table(spark, "a bigint, b bigint", edges))
    ) == [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 260), 999]),
    ]


def test_handles_duplicate_rows_null_ids_and_column_conflicts(spark):
    text, unrelated_text = prose(1), prose(2)
    rows = [
        (5, text),
        (5, text),
        (7, text.upper()),
        (8, f"{text} more"),
        (None, text),
        (None, text),
    ]
    rows += [(1, None), (2, None), (2, None), (9, unrelated_text)]
    schema = "component_id string, doc_id bigint, text string, `odd.count` int"
    docs = table(spark, schema, [("own", *row, 0) for row in rows])
    assert collect_sorted_tuples(
        find_near_duplicates(docs), "doc_id", "component_id", "n_links"
    ) == [
        *[(None, None, 0)] * 2,
        *[
            (1, 1, 0),
            (2, 2, 0),
            (2, 2, 0),
            (5, 5, 3),
            (5, 5, 3),
            (7, 5, 3),
            (8, 5, 3),
            (9, 9, 0),
        ],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (2,),
        (5,),
        (9,),
    ]


def test_id_with_multiple_texts_is_treated_as_one_document(spark):
    rows = [(1, prose(1, 90)), (1, prose(2)), (2, prose(1, 91)), (3, prose(2))]
    result_df = find_near_duplicates(table(spark, "doc_id bigint, text string", rows))
    assert collect_sorted_tuples(result_df) == [
        (1, 76, 1, 2),
        (1, 86, 1, 2),
        (2, 87, 1, 2),
        (3, 76, 3, 0),
    ]
