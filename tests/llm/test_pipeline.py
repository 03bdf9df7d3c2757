"""Test each pipeline stage on the corpus with synthetic documents injected."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtledger.session import checkpoint_as_table
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support.tables import data_folder, read_table_rows, collect_sorted_tuples

JUNK, TOXIC, COPY, NEAR_COPY, LEAK, ODD = range(10_000, 10_006)


def collect_doc_ids(docs) -> set:
    return {doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")}


@pytest.fixture(scope="module")
def clean(small) -> list[tuple[int, str]]:
    clean_ids_df = small.labels.filter("quality = 1 AND toxic = 0").select("doc_id")
    english_df = small.documents.filter("lang = 'en' AND n_chars BETWEEN 1000 AND 2000")
    return collect_sorted_tuples(
        english_df.join(clean_ids_df, "doc_id"), "doc_id", "text"
    )


@pytest.fixture(scope="module")
def results(spark, small, clean) -> list:
    """Run the stages in order and return the input DataFrame followed by each stage's output."""
    texts = [text for _, text in clean]
    benchmark_text = max(
        (row["text"] for row in read_table_rows(small.folder, "benchmark")), key=len
    )
    injected_rows = [
        (JUNK, "### ".join(texts[0].split())),
        (TOXIC, texts[1].replace(" the ", " the stupid idiot ", 4)),
        (COPY, texts[2]),
        (NEAR_COPY, f"{texts[2]} and the end"),
        (LEAK, f"{texts[3][:600]} {benchmark_text}"),
        *((doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (ODD, None)),
    ]
    docs = small.documents.unionByName(
        table(spark, "doc_id bigint, text string", injected_rows),
        allowMissingColumns=True,
    )
    conflicting_columns = [
        "score",
        "toxic",
        "component_id",
        "contaminated",
        "token_ids",
        "count",
    ]
    dfs = [docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("own")))]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(checkpoint_as_table(stage(spark, dfs[-1], small.folder)))
    return dfs


def test_each_stage_drops_expected_injected_documents(results):
    ids = [collect_doc_ids(df) - {ODD, None} for df in results]
    dropped_ids = [
        {n for n in before - after if n >= JUNK} for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids == [{JUNK}, {TOXIC}, {COPY, NEAR_COPY}, {LEAK}, set()]
    assert all(after <= before for before, after in zip(ids, ids[1:]))


def test_classifiers_keep_clean_documents(results, clean):
    assert {doc_id for doc_id, _ in clean} <= collect_doc_ids(results[2])


def test_filters_preserve_schema_and_output_documents_round_trip(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert (
        collect_sorted_tuples(results[-1], "round_trips")
        == [(True,)] * results[-2].count()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, small, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, small.documents.limit(0), data_folder("sf0.001")).isEmpty()


def test_run_returns_unique_doc_ids(spark):
    ids = collect_sorted_tuples(
        corpus_pipeline.run(spark, data_folder("sf0.001")), "doc_id"
    )
    assert 100 < len(ids) == len(set(ids)) < 200
