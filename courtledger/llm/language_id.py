"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed n-grams. The model is trained with FTRL-Proximal (McMahan et
al., "Ad click prediction: a view from the trenches", KDD 2013) under an elastic-net penalty, and
the scores are calibrated by temperature scaling on held-out examples.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm.batches import (
    chunks,
    map_batches,
    map_texts,
    records,
    sum_segments,
)
from courtledger.llm.columns import sanitize_text, with_fields
from courtledger.llm.features import SparseRows, character_ngrams, softmax
from courtledger.llm.training import Examples, Sample, SampleLimits, shuffle_per_epoch

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_TEMPERATURES = np.geomspace(0.05, 20, 121)

# Hold out every fifth example of each language for calibration.
_CALIBRATION_STEP = 5


@dataclass(frozen=True)
class Settings:
    """Feature, sampling and FTRL settings.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    ngram_sizes: range = range(1, 4)
    bits: int = 18
    sample: SampleLimits = SampleLimits(rows=8_000, text_bytes=32 << 20)
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A fitted model. ``weight_row`` maps each hash bucket to its row in ``weights``, or to -1."""

    settings: Settings
    languages: Sequence[str]
    idf: np.ndarray
    weight_row: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return the calibrated logit of each language for each row."""
        return (
            features.renumbered(self.weight_row).times(self.weights) / self.temperature
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        probabilities = softmax(self.logits(_tf_idf(texts, self.idf, self.settings)))
        can_predict = pc.and_(
            pc.match_substring_regex(texts, _LETTER), bool(self.languages)
        )
        predictions = pa.array(self.languages or [UNDETERMINED]).take(
            probabilities.argmax(axis=1)
        )
        return records(
            lang_pred=pc.if_else(can_predict, predictions, UNDETERMINED),
            score=pc.if_else(can_predict, probabilities.max(axis=1), 0.0),
        )


def train(docs: DataFrame, settings: Settings = Settings()) -> LanguageIdentifier:
    """Train on the (doc_id, text, lang) rows that have a language label and at least one letter.

    Document frequencies are computed over all such rows. The weights are fitted on a sample
    bounded by ``settings.sample``, in which all languages count equally.
    """
    labelled_docs = docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER))
    idf = _compute_idf(labelled_docs, settings)
    sample = Sample.draw(labelled_docs, labelled_docs, settings.sample)
    examples = sample.examples(lambda texts: _tf_idf(texts, idf, settings))
    is_holdout = np.zeros(len(examples.targets), bool)
    for target in range(len(sample.classes)):
        class_rows = np.flatnonzero(examples.targets == target)
        is_holdout[class_rows[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]] = True
    n_classes = max(len(sample.classes), 1)
    buckets, weights = _fit_ftrl(
        examples, np.flatnonzero(~is_holdout), n_classes, settings
    )
    weight_row = np.full(len(idf), -1, np.int32)
    weight_row[buckets] = np.arange(len(buckets))
    model = LanguageIdentifier(settings, sample.classes, idf, weight_row, weights)
    logits = [
        model.logits(_slice_row(examples.features, row))[0]
        for row in np.flatnonzero(is_holdout)
    ]
    return replace(
        model,
        temperature=fit_temperature(np.array(logits), examples.targets[is_holdout]),
    )


def predict(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add or replace the ``lang_pred`` column and its probability, ``score``.

    Only ``text`` is read, without truncation. If it is null or has no letters, or if the model had
    no training data, the language is ``und`` with score 0. Ties are broken alphabetically. Each
    row, including duplicates, is classified independently without a shuffle.
    """
    return with_fields(
        docs, map_texts("text", model.identify, "lang_pred string, score double")
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    As in Platt scaling, labels are smoothed to probability (n + 1) / (n + 2), so that n correctly
    classified examples do not push all scores to 1.
    """
    if not len(targets) or logits.shape[1] < 2:
        return 1.0
    smoothing = 1 / (len(targets) + 2)
    soft_targets = np.full(logits.shape, smoothing / (logits.shape[1] - 1))
    soft_targets[np.arange(len(targets)), targets] = 1 - smoothing

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (soft_targets * scaled).sum()

    return float(min(_TEMPERATURES, key=log_loss))


def _slice_row(features: SparseRows, row: int) -> SparseRows:
    columns, values = features.row(row)
    return SparseRows(np.array([0, len(columns)]), columns, values)


def _count_ngrams(texts: pa.Array, settings: Settings) -> SparseRows:
    ngrams = character_ngrams(pc.utf8_lower(texts), settings.ngram_sizes)
    return SparseRows.counting(ngrams, len(texts), settings.bits)


def _tf_idf(texts: pa.Array, idf: np.ndarray, settings: Settings) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (log) term frequencies."""
    counts = _count_ngrams(texts, settings)
    rows = counts._replace(
        values=(1 + np.log(counts.values)) * idf.take(counts.columns)
    )
    return rows.divided_by(np.sqrt(sum_segments(rows.values**2, rows.offsets)))


def _compute_idf(docs: DataFrame, settings: Settings) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hash bucket.

    Each task accumulates one array of bucket counts, with its document count in the last element.
    """
    n_buckets = 1 << settings.bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets + 1, np.int64)
        for texts in chunks(batch["text"] for batch in batches):
            np.add.at(totals, _count_ngrams(texts, settings).columns, 1)
            totals[n_buckets] += len(texts)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    bucket_counts = (
        docs.select(sanitize_text("text").alias("text"))
        .transform(map_batches, count_doc_frequencies, "bucket bigint, n bigint")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    doc_freq = np.zeros(n_buckets + 1)
    doc_freq[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return (1 + np.log((1 + doc_freq[n_buckets]) / (1 + doc_freq[:n_buckets]))).astype(
        np.float32
    )


def _fit_ftrl(
    examples: Examples, train_rows: np.ndarray, n_classes: int, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with FTRL-Proximal and return the buckets with non-zero weights, and those weights."""
    buckets = np.flatnonzero(np.bincount(examples.features.columns))
    bucket_to_row = np.zeros(1 << settings.bits, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    z = np.zeros((len(buckets), n_classes), np.float32)
    sqrt_n = np.zeros_like(z)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
        return soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    for row in shuffle_per_epoch(train_rows, settings.epochs, settings.seed):
        columns, values = examples.features.row(row)
        active = bucket_to_row.take(columns)
        old_z = z.take(active, axis=0)
        old_sqrt_n = sqrt_n.take(active, axis=0)
        weights = compute_weights(old_z, old_sqrt_n)
        error = softmax(values @ weights)
        error[examples.targets[row]] -= 1
        gradient = np.outer(values, error)
        new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
        z[active] = (
            old_z + gradient - (new_sqrt_n - old_sqrt_n) / settings.alpha * weights
        )
        sqrt_n[active] = new_sqrt_n
    weights = compute_weights(z, sqrt_n)
    is_nonzero = weights.any(axis=1)
    return buckets[is_nonzero], weights[is_nonzero]
