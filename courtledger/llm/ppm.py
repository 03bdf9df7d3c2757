"""Byte-level prediction by partial matching (PPM), with the context trie as a distributed table.

Escape probabilities use Moffat's method C: a context with d distinct symbols and n total
occurrences escapes with probability d / (n + d). After an escape, the symbols of the longer
context are excluded from the shorter one.

A *gram* is a byte n-gram packed into an integer: one byte and the ``order`` bytes before it. A trie
*node* is a packed context prefixed with a 1 bit; its parent is the context without its first byte.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.batches import get_byte_buffers
from courtledger.session import checkpoint_as_table

MAX_ORDER = 6

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY = 0xFF
_ALPHABET_SIZE = 256


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed n-gram for each byte and end-of-text symbol, and the offsets of each text."""
    data, offsets = get_byte_buffers(texts)
    symbols = np.insert(data, offsets[1:], BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.zeros(7, np.uint8), symbols])
    byte_windows = np.ndarray(len(symbols), ">i8", padded, strides=(1,))
    gram_mask = (1 << 8 * (order + 1)) - 1
    packed = byte_windows.astype(np.int64) & gram_mask
    for position in range(order):
        indices = offsets[:-1] + position
        packed[indices[indices < offsets[1:]]] |= (
            gram_mask >> 8 * (position + 1) << 8 * (position + 1)
        )
    return packed, offsets


@dataclass(frozen=True)
class Trie:
    """A context trie with one row per training context of up to ``order`` bytes.

    Each row holds the ``node``, the ``counts`` of the symbols that followed it, their ``total``,
    and ``in_parent``: the parent's total for the same symbols, which is subtracted on exclusion.
    """

    order: int
    nodes: DataFrame

    @classmethod
    def build(cls, gram_counts: DataFrame, order: int) -> Self:
        """Build the trie from the (gram, count) rows of the training corpus."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
        node, count = F.col("node"), F.col("count")
        edges = checkpoint_as_table(
            gram_counts.select(_symbol().alias("symbol"), count, _path(order))
            .groupBy("depth", "node", "symbol")
            .agg(F.sum(count).alias("count"))
        )
        leading_bit = F.expr("shiftleft(1L, 8 * (depth - 1))")
        parent = F.when(F.col("depth") > 0, node % leading_bit + leading_bit)
        parent_counts = edges.select(
            node.alias("parent"), "symbol", count.alias("in_parent")
        )
        nodes = (
            edges.withColumn("parent", parent)
            .join(parent_counts, ["parent", "symbol"], "left")
            .groupBy("node")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("symbol", count))).alias(
                    "counts"
                ),
                F.sum(count).alias("total"),
                F.sum("in_parent").alias("in_parent"),
            )
        )
        return cls(order, checkpoint_as_table(nodes))

    def log_probabilities(self, distinct_grams: DataFrame) -> DataFrame:
        """Return the ``log10`` probability of the last byte of each ``gram``, even if unseen."""
        counts = F.col("counts")
        node_stats = F.struct(
            "depth",
            F.try_element_at(counts, _symbol()).alias("hits"),
            F.size(counts).alias("kinds"),
            "total",
            "in_parent",
        )
        path_stats = F.sort_array(
            F.collect_list(F.when(counts.isNotNull(), node_stats)), asc=False
        )
        return (
            distinct_grams.select("gram", _path(self.order))
            .join(self.nodes, "node", "left")
            .groupBy("gram")
            .agg(path_stats.alias("visits"))
            .select("gram", F.log10(_probability(F.col("visits"))).alias("log10"))
        )


def _symbol() -> Column:
    return (F.col("gram") % _ALPHABET_SIZE).cast("int")


def _path(order: int) -> Column:
    """Explode an n-gram into one (depth, node) row per context, starting with the empty context."""
    context = F.shiftright("gram", 8)
    nodes = [
        context % (1 << 8 * depth) + (1 << 8 * depth) for depth in range(order + 1)
    ]
    return F.posexplode(F.array(*nodes)).alias("depth", "node")


def _probability(path_stats: Column) -> Column:
    """Compute a symbol's probability, backing off from the longest known context until it is found.

    If the empty context also escapes, fall back to a uniform distribution over unseen symbols.
    """

    def make_state(probability, found, excluded_total, n_excluded_symbols) -> Column:
        return F.struct(
            F.lit(probability).alias("chance"),
            F.lit(found).alias("found"),
            F.lit(excluded_total).cast("bigint").alias("excluded_total"),
            F.lit(n_excluded_symbols).alias("excluded_kinds"),
        )

    def update_state(acc: Column, node: Column) -> Column:
        total = node.total - acc.excluded_total
        n_symbols = node.kinds - acc.excluded_kinds
        step_prob = F.when(
            n_symbols > 0, F.coalesce(node.hits, n_symbols) / (total + n_symbols)
        ).otherwise(1.0)
        updated = make_state(
            acc.chance * step_prob, node.hits.isNotNull(), node.in_parent, node.kinds
        )
        return F.when(acc.found, acc).otherwise(updated)

    def finish(acc: Column) -> Column:
        n_unseen = F.greatest(_ALPHABET_SIZE - acc.excluded_kinds, F.lit(1))
        return F.when(acc.found, acc.chance).otherwise(acc.chance / n_unseen)

    return F.aggregate(path_stats, make_state(1.0, False, 0, 0), update_state, finish)
