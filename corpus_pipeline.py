"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the output of the previous stage, and the corpus directory, which
holds the labels and the benchmark. Every stage except the last preserves its input schema, and
all stages handle nulls, empty texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm import (
    bpe,
    decontamination,
    jaccard_join,
    quality_classifier,
    toxicity,
)
from courtledger.llm.columns import sanitize_text
from courtledger.llm.corpus import Corpus, load_default_tokenizer
from courtledger.session import build_session, checkpoint_as_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the corpus's quality labels.

    Rows are scored independently, and null text is treated as empty.
    """
    corpus = Corpus(spark, sf_dir)
    model = quality_classifier.train(corpus.documents, corpus.labels)
    return quality_classifier.drop_low_quality(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows classified as non-toxic by a model trained on the corpus's toxicity labels.

    Rows are scored independently, and null text is treated as empty.
    """
    corpus = Corpus(spark, sf_dir)
    return toxicity.drop_toxic(docs, toxicity.train(corpus.documents, corpus.labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles.
    Duplicate rows are kept once. Rows with no words or no id are not clustered and pass through.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with benchmark passages.

    Rows are scored independently, and rows with no words are kept.
    """
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its ids decode back to its text. Null text has no ids."""
    return bpe.encode_and_decode(docs, load_default_tokenizer()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", drop_poor),
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, checkpointing each result to the shared directory."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
