"""Queries that run each corpus operator with standard parameters on a full table in ``sf_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm import (
    bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    lm_scoring,
    quality_classifier,
    quality_rules,
    toxicity,
    warc,
)
from courtledger.llm.columns import fold
from courtledger.llm.corpus import Corpus, load_default_tokenizer
from courtledger.llm.shingle_sets import SimilaritySettings
from courtledger.session import new_scratch_path


def _sha256_of_list(col_name: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(col_name).cast("array<string>")), 256)


def divergence_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using references fitted on the same corpus."""
    docs = Corpus(spark, sf_dir).documents.select("doc_id", "text", "lang")
    return quality_rules.apply_quality_rules(
        docs, quality_rules.fit_references(docs)
    ).drop("text", "lang")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC files to the shared scratch directory and read the records back."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write(Corpus(spark, sf_dir).pages, warc_dir)
    return warc.read(spark, warc_dir, with_payloads=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding one third (``held_out``) from training."""
    docs = Corpus(spark, sf_dir).documents
    held_out = fold(3) == 1
    predictions = language_id.predict(docs, language_id.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = Corpus(spark, sf_dir).documents
    return jaccard_join.find_near_duplicates(
        docs, SimilaritySettings(shingle_words=4, percent=85)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, excluding one fifth (``held_out``) from training."""
    corpus = Corpus(spark, sf_dir)
    held_out = fold(5) == 0
    model = quality_classifier.train(corpus.documents, corpus.labels.filter(~held_out))
    scored = quality_classifier.score(corpus.documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity severity, excluding one fifth (``held_out``) from training."""
    corpus = Corpus(spark, sf_dir)
    held_out = fold(5) == 0
    model = toxicity.train(corpus.documents, corpus.labels.filter(~held_out))
    return toxicity.assess(corpus.documents, model).select(
        "doc_id",
        "toxic",
        "score",
        "expected_severity",
        "grade",
        held_out.alias("held_out"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    corpus = Corpus(spark, sf_dir)
    return decontamination.measure_contamination(
        corpus.documents, corpus.benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256_of_list("item_ids").alias("items_sha256"),
        "contaminated",
    )


def ppm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood, excluding one tenth (``held_out``) from training."""
    docs = Corpus(spark, sf_dir).documents
    held_out = fold(10) == 0
    model = lm_scoring.train(docs.filter(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = html_extraction.extract(Corpus(spark, sf_dir).pages)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(
        Corpus(spark, sf_dir).documents, load_default_tokenizer()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256_of_list("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
