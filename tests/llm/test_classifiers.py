"""Tests for the language, quality and toxicity classifiers, evaluated on held-out documents."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtledger.llm import language_id, quality_classifier, queries, toxicity
from courtledger.llm.features import SparseRows, character_ngrams, softmax
from courtledger.llm.training import Examples, Sample, SampleLimits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_single_udf_pass,
    documents,
    collect_sorted_by_id,
    prose,
    table,
)
from tests.support.tables import collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def share(rows, value_fn) -> float:
    return sum(map(value_fn, rows)) / len(rows)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Duplicated edge-case texts with null IDs and columns that collide with output names."""
    conflicting_columns = dict.fromkeys(
        ["score", "toxic", "predicted", "lang_pred", "label"], F.lit("old")
    )
    docs = documents(spark, EDGE_CASE_TEXTS * 2)
    return docs.withColumns(
        conflicting_columns
        | {"doc_id": F.lit(None).cast("bigint"), "lang": F.lit("en")}
    )


def test_ngrams_respect_text_and_word_boundaries():
    texts = pa.array(["ab ab", "", "é🙂"])
    for within_words, expected_counts in ((False, [5, 0, 2]), (True, [4, 0, 2])):
        counts = SparseRows.counting(
            character_ngrams(texts, range(3, 4), within_words), 3, 20
        )
        assert [counts.row(row)[1].sum() for row in range(3)] == expected_counts
    assert list(counts.row(0)[1]) == [2, 2]
    single_text_counts = SparseRows.counting(
        character_ngrams(texts[2:], range(3, 4), True), 1, 20
    )
    assert list(single_text_counts.columns) == list(counts.row(2)[0])


def test_sample_is_bounded_balanced_and_reweighted(spark):
    docs = documents(spark, ["x" * (1 + n % 7) for n in range(400)] + [None])
    labels = docs.select(
        "doc_id", (F.col("doc_id") % 20 == 0).cast("int").alias("label")
    )
    sample = Sample.draw(
        docs.union(docs), labels, SampleLimits(rows=30, text_bytes=1000)
    )
    label_counts = Counter(
        label for (label,) in collect_sorted_tuples(sample.rows, "label")
    )
    assert label_counts.total() <= 30 and min(label_counts.values()) >= 8
    examples = sample.examples(
        lambda texts: SparseRows.counting(
            character_ngrams(texts, range(1, 2)), len(texts), 8
        )
    )
    assert np.average(examples.targets, weights=examples.weights) == pytest.approx(
        21 / 401
    )
    byte_limited_sample = Sample.draw(
        docs, labels, SampleLimits(rows=30, text_bytes=40)
    )
    assert (
        33
        < sum(
            len(text)
            for (text,) in collect_sorted_tuples(byte_limited_sample.rows, "text")
        )
        <= 40
    )


def test_language_model_is_accurate_and_calibrated_on_held_out_docs(spark, small):
    predictions_df = queries.language_predictions(spark, small.folder)
    rows = collect_sorted_by_id(
        predictions_df.filter("held_out").join(small.documents, "doc_id")
    )
    accuracy = share(rows, lambda row: row["lang_pred"] == row["lang"])
    assert len(rows) > 300 and accuracy > 0.98
    assert share(rows, lambda row: row["score"]) == pytest.approx(accuracy, abs=0.03)
    assert_single_udf_pass(predictions_df)


def test_l1_penalty_makes_language_model_sparse(spark, odd_docs):
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "жзийк"}
    rows = [
        (n, prose(n, 30, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 20)
    ]
    docs = table(
        spark, "doc_id bigint, text string, lang string", [*rows, (60, "abc", None)]
    )
    dense, sparse = (
        language_id.train(docs, language_id.Settings(l1=l1)) for l1 in (0, 0.1)
    )
    assert np.count_nonzero(sparse.weights) < np.count_nonzero(dense.weights) / 2
    assert sparse.identify(pa.array(["ЖИЗ", "abba"])).field(0).to_pylist() == [
        "cc",
        "aa",
    ]
    for row in collect_sorted_by_id(language_id.predict(odd_docs, sparse)):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (alphabets if has_letter else ["und"])
            and 0 <= row["score"] <= 1
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    targets = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert language_id.fit_temperature(4 * logits, targets) == pytest.approx(4, rel=0.1)


def test_quality_model_recall_on_held_out_docs(spark, medium):
    scored_df = queries.quality_scores(spark, medium.folder)
    rows = collect_sorted_by_id(
        scored_df.filter("held_out").join(medium.labels, "doc_id")
    )
    for quality, min_recall in ((0, 0.95), (1, 0.99)):
        class_rows = [row for row in rows if row["quality"] == quality]
        assert share(class_rows, lambda row: row["predicted"] == quality) > min_recall
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    assert_single_udf_pass(scored_df)


def test_quality_model_is_partition_independent_and_scores_edge_cases(small, odd_docs):
    settings = quality_classifier.Settings(min_steps=0)
    model = quality_classifier.train(small.documents, small.labels, settings)
    retrained_model = quality_classifier.train(
        small.documents.repartition(5), small.labels, settings
    )
    assert np.array_equal(model.embeddings, retrained_model.embeddings)
    scores = set(
        collect_sorted_tuples(
            quality_classifier.score(odd_docs, model), "text", "score"
        )
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_unseen_symbol_sequences_are_classified_as_low_quality(spark, small):
    clean_df = small.documents.join(
        small.labels.filter("quality = 1"), "doc_id"
    ).filter("n_chars > 500")
    model = quality_classifier.train(small.documents, small.labels)
    # Deliberately corrupt high-quality texts with symbols.
    corrupted_df = clean_df.withColumn("text", F.regexp_replace("text", " ", "~@^ "))
    assert (
        not clean_df.isEmpty()
        and quality_classifier.drop_low_quality(corrupted_df, model).isEmpty()
    )


def test_toxicity_model_recall_on_held_out_docs(spark, medium):
    scored_df = queries.toxicity_severity(spark, medium.folder)
    labels = medium.labels.filter("quality = 1").select(
        "doc_id", F.col("toxic").alias("label")
    )
    rows = collect_sorted_by_id(scored_df.filter("held_out").join(labels, "doc_id"))
    for label, min_recall in ((0, 0.99), (1, 0.95)):
        class_rows = [row for row in rows if row["label"] == label]
        assert share(class_rows, lambda row: row["toxic"] == label) > min_recall
    assert_single_udf_pass(scored_df)


def test_ordinal_regression_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, 0.0, 1.0]
    thresholds = [1.0, 2.5, 4.0]
    dense = rng.poisson(0.8, (8000, 3)).astype(np.float32)
    targets = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(
        np.arange(0, dense.size + 1, 3), np.tile(range(3), 8000), dense.ravel()
    )
    fitted_params = toxicity.fit(
        Examples(features, targets, np.ones(8000)), 3, toxicity.Settings()
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_toxicity_model_distinguishes_four_severity_grades(spark, odd_docs):
    # Synthetic insults, indexed by severity grade.
    insults = ["", "blockwug", "gulpwuzzy", "wumblyox"]

    def make_text(doc_id: int) -> str:
        words = [*prose(doc_id, 40).split(), *[insults[doc_id % 4].upper() + "!"] * 3]
        return " ".join(random.Random(doc_id).sample(words, len(words)))

    docs = documents(spark, map(make_text, range(400)))
    labels = table(
        spark, LABELS_SCHEMA, [(n, None, n % 4) for n in range(300)] + [(300, 1, None)]
    )
    model = toxicity.train(docs, labels)
    assert len(model.thresholds) == 3 and all(np.diff(model.thresholds) > 0)
    for row in collect_sorted_by_id(
        toxicity.assess(docs.filter("doc_id >= 300"), model)
    ):
        grade = row["doc_id"] % 4
        assert (row["grade"], row["toxic"]) == (grade, grade > 0)
        assert row["expected_severity"] == pytest.approx(grade, abs=0.3)
    assert collect_sorted_tuples(toxicity.assess(odd_docs, model), "toxic") == [
        (False,)
    ] * 2 * len(EDGE_CASE_TEXTS)


def test_models_trained_on_empty_input_return_defaults(spark, odd_docs):
    empty_df = odd_docs.limit(0)
    labels = table(spark, LABELS_SCHEMA, [(1, 1, 1), (None, None, None)])
    language_df = language_id.predict(odd_docs, language_id.train(empty_df))
    quality_df = quality_classifier.score(
        odd_docs, quality_classifier.train(empty_df, labels)
    )
    severity_df = toxicity.assess(odd_docs, toxicity.train(odd_docs, labels.limit(0)))
    assert set(collect_sorted_tuples(language_df, "lang_pred", "score")) == {("und", 0)}
    assert set(collect_sorted_tuples(quality_df, "score", "predicted")) == {(0.5, 1)}
    assert set(collect_sorted_tuples(severity_df, "expected_severity", "toxic")) == {
        (0, False)
    }


def test_models_trained_on_single_class_predict_that_class(spark):
    docs = documents(spark, map(prose, range(5))).withColumn("lang", F.lit("xx"))
    labels = table(spark, LABELS_SCHEMA, [(n, 0, 2) for n in range(5)])
    settings = replace(quality_classifier.Settings(), min_steps=200)
    quality_model = quality_classifier.train(docs, labels, settings)
    language_df = language_id.predict(docs, language_id.train(docs))
    assert set(collect_sorted_tuples(language_df, "lang_pred", "score")) == {("xx", 1)}
    assert quality_classifier.drop_low_quality(docs, quality_model).isEmpty()
    assert set(
        collect_sorted_tuples(
            toxicity.assess(docs, toxicity.train(docs, labels)), "grade"
        )
    ) == {(2,)}
