"""A fastText-style quality classifier on averaged subword embeddings.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (EACL 2017):
hashed words and character n-grams each have a learned embedding, and a document's embeddings are
mean-pooled and passed to a softmax layer.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.batches import get_byte_buffers, map_texts, sum_segments
from courtledger.llm.features import (
    FeatureOccurrences,
    SparseRows,
    character_ngrams,
    softmax,
)
from courtledger.llm.hashing import GOLDEN_RATIO_64, WordSpans
from courtledger.llm.training import Examples, Sample, SampleLimits, shuffle_per_epoch

MIN_SCORE = 0.3

_LABELS = (0, 1)
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])


@dataclass(frozen=True)
class Settings:
    """Feature, sampling and SGD settings. Training runs for at least ``min_steps`` steps."""

    ngram_sizes: range = range(2, 5)
    bits: int = 18
    dimensions: int = 8
    sample: SampleLimits = SampleLimits(rows=6_000, text_bytes=16 << 20)
    epochs: int = 5
    min_steps: int = 5_000
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted model: one embedding per hash bucket and a softmax layer over labels 0 and 1."""

    settings: Settings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def chance_of_good(self) -> Column:
        """Return the probability of label 1 (high quality) for the ``text`` column.

        The output layer is linear, so it is applied once to the embeddings instead of per document.
        """
        settings = self.settings
        bucket_logits = self.embeddings @ self.output
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                softmax(
                    _feature_frequencies(texts, settings).times(bucket_logits) + bias
                )[:, 1]
            )

        return map_texts("text", predict_proba, "double")


def train(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> QualityModel:
    """Train on a sample of the labelled (doc_id, text) rows, bounded by ``settings.sample``.

    ``labels`` has doc_id and quality columns; quality values other than 0 or 1 are ignored. If
    there are no labelled documents, every text scores 0.5.
    """
    int_labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = Sample.draw(
        docs, int_labels.filter(F.col("label").isin(*_LABELS)), settings.sample
    )
    examples = sample.examples(lambda texts: _feature_frequencies(texts, settings))
    targets = np.array(sample.classes, np.int64)[examples.targets]
    return _fit_sgd(examples._replace(targets=targets), settings)


def score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= min_score``) columns.

    Only ``text`` is read, without truncation, and null is treated as empty. Each row, including
    duplicates, is scored independently without a shuffle.
    """
    scored = docs.withColumn("score", model.chance_of_good())
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that :func:`score` classifies as high quality, preserving the input columns."""
    return docs.filter(model.chance_of_good() >= min_score)


def _feature_frequencies(texts: pa.Array, settings: Settings) -> SparseRows:
    """Compute each text's relative bucket frequencies, the weights for mean-pooling embeddings.

    A word that repeats the previous word also emits one repetition feature per byte, since a mean
    of word and subword embeddings cannot otherwise distinguish repeated words from normal prose.
    """
    words = WordSpans.of(texts)
    rows, hashes = words.rows(), words.hashes()
    repeat_indices = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    )
    repeat_rows = np.repeat(rows[repeat_indices], words.lengths[repeat_indices])
    features = [
        FeatureOccurrences(rows, hashes),
        FeatureOccurrences(repeat_rows, np.full(len(repeat_rows), GOLDEN_RATIO_64)),
        _punctuation_bigrams(texts),
        *character_ngrams(texts, settings.ngram_sizes, within_words=True),
    ]
    counts = SparseRows.counting(features, len(texts), settings.bits)
    return counts.divided_by(sum_segments(counts.values, counts.offsets))


def _punctuation_bigrams(texts: pa.Array) -> FeatureOccurrences:
    """Map every pair of consecutive ASCII punctuation characters to one shared feature.

    This lets the model generalise from runs of one symbol to symbols absent from the sample.
    """
    data, offsets = get_byte_buffers(texts)
    is_punctuation = _IS_PUNCTUATION.take(data)
    starts = np.flatnonzero(is_punctuation[:-1] & is_punctuation[1:])
    rows = np.searchsorted(offsets, starts, "right") - 1
    rows = rows[starts + 1 < offsets[rows + 1]].astype(np.uint32)
    return FeatureOccurrences(rows, np.full(len(rows), ~GOLDEN_RATIO_64))


def _fit_sgd(examples: Examples, settings: Settings) -> QualityModel:
    """Minimise log loss with SGD, decaying the learning rate linearly to zero.

    Each document's embedding update is divided by the sum of its squared feature frequencies, so
    the change in its mean embedding does not depend on how many features it has.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bits, settings.dimensions), np.float32)
    shape = (settings.dimensions, len(_LABELS))
    output = rng.normal(0, settings.dimensions**-0.5, shape).astype(np.float32)
    bias = np.zeros(len(_LABELS), np.float32)

    n_examples = len(examples.targets)
    epochs = max(settings.epochs, settings.min_steps // max(n_examples, 1))
    learning_rates = np.linspace(
        settings.learning_rate, 0, n_examples * epochs, endpoint=False
    )
    for row, learning_rate in zip(
        shuffle_per_epoch(np.arange(n_examples), epochs, settings.seed), learning_rates
    ):
        columns, frequencies = examples.features.row(row)
        vectors = embeddings.take(columns, axis=0)
        doc_embedding = frequencies @ vectors
        step = softmax(doc_embedding @ output + bias)
        step[examples.targets[row]] -= 1
        step *= learning_rate * examples.weights[row]
        if len(columns):
            embeddings[columns] = vectors - np.outer(
                frequencies / (frequencies @ frequencies), output @ step
            )
        output -= np.outer(doc_embedding, step)
        bias -= step
    return QualityModel(settings, embeddings, output, bias)
