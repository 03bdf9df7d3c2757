"""Bounded sampling of labelled documents for classifier training."""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm.batches import map_texts
from courtledger.llm.features import SPARSE_ROW_SCHEMA, SparseRows
from courtledger.session import checkpoint_as_table


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents, text bytes and distinct labels in a training sample."""

    rows: int
    text_bytes: int
    classes: int = 256


class Examples(NamedTuple):
    """In-memory training examples. ``weights`` have mean 1 and correct for class balancing."""

    features: SparseRows
    targets: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Sample:
    """Sampled documents (doc_id, label, text) and per-label row counts of the full labels table."""

    rows: DataFrame
    label_counts: dict

    @classmethod
    def draw(cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Self:
        """Sample by a hash of doc_id, balancing the classes as far as their sizes allow.

        ``labels`` has columns doc_id and label. Rows with a null ID, label or text are dropped, and
        IDs are deduplicated by taking the maximum label and text. To stay within ``limits``, the
        rarest classes and longest texts are dropped; texts are never truncated.
        """
        valid_labels = labels.select("doc_id", "label").dropna()
        ranked_labels = (
            valid_labels.groupBy("label").count().orderBy(F.desc("count"), "label")
        )
        counts = dict(sorted(ranked_labels.take(limits.classes)))
        count_map = F.create_map(
            *[F.lit(value) for entry in counts.items() for value in entry]
        )
        class_size = count_map[F.col("label")] if counts else F.lit(None).cast("bigint")
        sort_key = (
            F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") * class_size
        )
        sampled_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .filter(class_size.isNotNull())
            .orderBy(sort_key, "doc_id")
            .limit(limits.rows)
        )
        sampled_docs = checkpoint_as_table(
            docs.select("doc_id", F.col("text").cast("string"))
            .dropna()
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .withColumn("text_bytes", F.octet_length("text"))
        )
        return cls(_take_shortest(sampled_docs, limits.text_bytes), counts)

    @property
    def classes(self) -> list:
        """The labels in ascending order."""
        return list(self.label_counts)

    def examples(self, featurize: Callable[[pa.Array], SparseRows]) -> Examples:
        """Compute features on the executors and collect them to the driver, ordered by doc_id."""
        features = map_texts(
            "text", lambda texts: featurize(texts).to_arrow(), SPARSE_ROW_SCHEMA
        )
        sorted_docs = self.rows.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id"
        )
        table = sorted_docs.select("label", features.alias("features")).toArrow()
        labels = table["label"].to_pylist()
        matrix = SparseRows.from_arrow(table["features"])
        del table
        pa.default_memory_pool().release_unused()
        label_to_index = {label: i for i, label in enumerate(self.classes)}
        sample_counts = Counter(labels)
        weights = np.array(
            [self.label_counts[label] / sample_counts[label] for label in labels]
        )
        return Examples(
            matrix,
            np.array([label_to_index[label] for label in labels], np.int64),
            weights / weights.mean() if labels else weights,
        )


def _take_shortest(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Keep as many of the shortest texts as fit within a total of ``max_bytes``."""
    sort_cols = ["text_bytes", "doc_id"]
    sizes = (
        docs.select(sort_cols)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )
    n_selected = np.searchsorted(
        np.cumsum(sizes["text_bytes"].to_numpy()), max_bytes, "right"
    )
    if n_selected == len(sizes):
        return docs
    cutoff_key = [
        F.lit(sizes[name][n_selected].as_py()).alias(name) for name in sort_cols
    ]
    return docs.filter(F.struct(*sort_cols) < F.struct(*cutoff_key))


def shuffle_per_epoch(indices: np.ndarray, epochs: int, seed: int) -> Iterator[int]:
    """Yield all indices once per epoch, reshuffling each time."""
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        yield from rng.permutation(indices).tolist()
