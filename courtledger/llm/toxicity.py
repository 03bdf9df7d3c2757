"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word features.

This is McCullagh's proportional odds model: a text has one latent score, a weighted sum of its
features, and exceeds grade k with probability ``sigmoid(score - threshold[k])``. All grades share
the weights; only the ordered thresholds differ. Weights are non-negative, so benign words cannot
offset abusive ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.arithmetic import sum_if
from courtledger.llm.batches import chunks, map_batches, map_texts, records
from courtledger.llm.columns import sanitize_text, with_fields
from courtledger.llm.features import FeatureOccurrences, SparseRows
from courtledger.llm.hashing import WordSpans, mix64, hash_spans
from courtledger.llm.training import Examples, Sample, SampleLimits

MAX_TOXIC_PROBABILITY = 0.5

# Words consist of ASCII alphanumerics and any non-ASCII characters outside the Unicode
# punctuation, symbol and pictograph blocks.
_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"

_EPSILON = 1e-12


@dataclass(frozen=True)
class Settings:
    """Feature extraction, sampling and training settings.

    Features are words and their prefixes of ``stem_bytes`` bytes. A feature is selected if it is
    at least ``min_lift`` times as frequent above some grade threshold as below it, with a z-score
    of at least ``min_evidence``. Only the top ``max_features`` by z-score are kept. Counts are
    normalized by ``sqrt(max(n_words / min_words, 1))``.
    """

    stem_bytes: range = range(4, 9)
    bits: int = 20
    min_words: int = 100
    sample: SampleLimits = SampleLimits(rows=30_000, text_bytes=256 << 20, classes=16)
    min_lift: float = 3
    min_evidence: float = 3.5
    max_features: int = 4096
    l1: float = 0.2
    l2: float = 0.1
    steps: int = 400
    learning_rate: float = 0.1


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """Fitted model: ascending grades, the thresholds between them, and selected feature weights."""

    settings: Settings
    grades: np.ndarray
    thresholds: np.ndarray
    weight_number: np.ndarray
    weights: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's expected grade, median grade, and probability of a grade above 0."""
        features = _extract_features(texts, self.settings).renumbered(
            self.weight_number
        )
        exceedance_probs = _exceedance_probabilities(
            features.times(self.weights), self.thresholds
        )
        grade_probs = -np.diff(exceedance_probs)
        return records(
            expected_severity=grade_probs @ self.grades,
            grade=self.grades[(exceedance_probs[:, 1:] > 0.5).sum(axis=1)].astype(
                np.int32
            ),
            score=np.minimum(grade_probs @ (self.grades > 0), 1),
        )


def train(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> SeverityModel:
    """Train on a sample of the labelled documents (doc_id, text), bounded by ``settings.sample``.

    ``labels`` has columns doc_id and toxic, where 0 is clean and higher integers are more severe.
    With no labelled documents the model always predicts clean; with a single grade it always
    predicts that grade.
    """
    grade_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = Sample.draw(docs, grade_labels, settings.sample)
    buckets = _select_features(sample, settings)
    bucket_to_index = np.full(1 << settings.bits, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    examples = sample.examples(
        lambda texts: _extract_features(texts, settings).renumbered(bucket_to_index)
    )
    observed_targets, targets = np.unique(examples.targets, return_inverse=True)
    grades = np.array(
        [sample.classes[target] for target in observed_targets] or [0], np.float64
    )
    weights, thresholds = fit(
        examples._replace(targets=targets), len(buckets), settings
    )
    return SeverityModel(settings, grades, thresholds, bucket_to_index, weights)


def assess(
    docs: DataFrame,
    model: SeverityModel,
    max_probability: float = MAX_TOXIC_PROBABILITY,
) -> DataFrame:
    """Add or overwrite the expected_severity, grade, score and toxic columns.

    ``score`` is the probability of a grade above 0, and ``toxic`` is true if it exceeds
    ``max_probability``. Scoring uses the full ``text`` and no other column; null or empty text gets
    the model's minimum values. Rows are scored independently, including duplicates, with no shuffle.
    """
    return with_fields(docs, _predict_severity(model)).withColumn(
        "toxic", F.col("score") > max_probability
    )


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    max_probability: float = MAX_TOXIC_PROBABILITY,
) -> DataFrame:
    """Drop the rows that :func:`assess` would flag as toxic, leaving the schema unchanged."""
    return docs.filter(_predict_severity(model).score <= max_probability)


def fit(
    examples: Examples, n_features: int, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood, using projected Adam.

    Targets must be consecutive grade indices starting at 0.
    """
    features, targets, example_weights = examples
    cumulative_priors = np.cumsum(np.bincount(targets, example_weights))[:-1] / max(
        len(targets), 1
    )
    parameters = np.concatenate(
        [np.zeros(n_features), np.log(cumulative_priors / (1 - cumulative_priors))]
    )
    weights = parameters[:n_features]
    thresholds = parameters[n_features:]
    rows = np.arange(len(targets))
    n_bounds = len(thresholds) + 2
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, settings.steps + 1):
        exceedance_probs = _exceedance_probabilities(
            features.times(weights), thresholds
        )
        p_at_least = exceedance_probs[rows, targets]
        p_above = exceedance_probs[rows, targets + 1]
        scale = example_weights / np.maximum(p_at_least - p_above, _EPSILON)
        lower_grad = p_at_least * (1 - p_at_least) * scale
        upper_grad = p_above * (1 - p_above) * scale
        weight_grad_terms = (
            features.spread((p_at_least + p_above - 1) * example_weights)
            * features.values
        )
        penalty_grad = settings.l1 + settings.l2 * weights
        gradient = np.concatenate(
            [
                np.bincount(features.columns, weight_grad_terms, n_features)
                + penalty_grad,
                (
                    np.bincount(targets, lower_grad, n_bounds)
                    - np.bincount(targets + 1, upper_grad, n_bounds)
                )[1:-1],
            ]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = settings.learning_rate * (1 - step / (settings.steps + 1))
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
        np.maximum(weights, 0, out=weights)
        thresholds.sort()
    return weights, thresholds


def _predict_severity(model: SeverityModel) -> Column:
    return map_texts(
        "text", model.assess, "expected_severity double, grade int, score double"
    )


def _exceedance_probabilities(
    latent_scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade >= k) for each score and grade k, with a trailing column of zeros."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh((latent_scores[:, None] - bounds) / 2)) / 2


def _extract_features(texts: pa.Array, settings: Settings) -> SparseRows:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " ")
    words = WordSpans.of(normalized, _WORD_BYTES)
    rows = words.rows()
    occurrences = [FeatureOccurrences(rows, mix64(words.hashes()))]
    for stem_length in settings.stem_bytes:
        word_indices = np.flatnonzero(words.lengths >= stem_length)
        stem_hashes = hash_spans(
            words.data,
            words.starts[word_indices],
            np.full(len(word_indices), stem_length),
        )
        occurrences.append(FeatureOccurrences(rows[word_indices], stem_hashes))
    counts = SparseRows.counting(occurrences, len(texts), settings.bits)
    return counts.divided_by(
        np.sqrt(np.maximum(words.counts() / settings.min_words, 1))
    )


def _select_features(sample: Sample, settings: Settings) -> np.ndarray:
    """Return the hash buckets significantly more frequent above some grade threshold than below."""
    grade_counts = dict(sorted(sample.rows.groupBy("label").count().collect()))
    grades = list(grade_counts)
    n_docs = sum(grade_counts.values())
    if len(grades) < 2:
        return np.zeros(0, np.int64)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((len(grades), 1 << settings.bits), np.int64)
        for batch in batches:
            for counts, grade in zip(doc_freqs, grades):
                for texts in chunks(
                    [batch["text"].filter(pc.equal(batch["label"], grade))]
                ):
                    np.add.at(counts, _extract_features(texts, settings).columns, 1)
        level, bucket = np.nonzero(doc_freqs)
        yield pa.record_batch(
            {"level": level, "bucket": bucket, "n": doc_freqs[level, bucket]}
        )

    def compute_z_score(level: int) -> Column:
        n = F.sum("n")
        prior = sum(grade_counts[grade] for grade in grades[level:]) / n_docs
        n_above = sum_if(F.col("level") >= level, "n")
        meets_min_lift = n_above / prior >= settings.min_lift * (n - n_above) / (
            1 - prior
        )
        standard_error = F.sqrt(prior * (1 - prior) * n * (1 - n / n_docs))
        return F.when(meets_min_lift, F.try_divide(n_above - n * prior, standard_error))

    best_z_score = F.array_max(F.array(*map(compute_z_score, range(1, len(grades)))))
    # A z-score cannot exceed sqrt(sample size), so lower the threshold for very small samples.
    z_threshold = min(settings.min_evidence, n_docs**0.5 / 4)
    top_features = (
        sample.rows.select("label", sanitize_text("text").alias("text"))
        .transform(
            map_batches, count_doc_freqs, "level bigint, bucket bigint, n bigint"
        )
        .groupBy("bucket")
        .agg(best_z_score.alias("evidence"))
        .filter(F.col("evidence") >= z_threshold)
        .orderBy(F.desc("evidence"), "bucket")
        .take(settings.max_features)
    )
    return np.array([bucket for bucket, _ in top_features], np.int64)
