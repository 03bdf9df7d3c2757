"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets are collapsed into one equivalence *class*, so exact
   duplicates add no further work.
2. Signatures prune classes that cannot have a match and partition the rest into *blocks*, with no
   matches across blocks. Without blocking, the next step would be quadratic in the corpus size.
3. The *core* of a large block is close enough to a single centre that its classes form a clique.
   They need no pairwise comparison, so large groups of minor variants take linear work.
4. Each block is split into bands by set size, and each band into *cells* of bounded size. A *tile*
   is a pair of cells from the same or adjacent bands. Each remaining candidate pair belongs to one
   tile only, where bitmap signatures bound its overlap before the sorted sets are intersected.
5. The spanning trees of the cores and the tiles are merged into connected components.

Document, class and link tables are never broadcast, since they all grow with the corpus.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.text import quoted
from courtledger.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    records,
)
from courtledger.llm.columns import with_fields
from courtledger.llm.components import find_connected_components
from courtledger.llm.shingle_sets import (
    SimilaritySettings,
    fingerprint,
    shingle_sets,
    signatures,
)
from courtledger.llm.tiles import TILE_RESULT_SCHEMA, compare
from courtledger.operators.hot_groups import HotGroups
from courtledger.operators.rows import (
    first_row,
    flag_matches,
    join_summary,
    prefilter_by_keys,
    disable_broadcast,
    split_by_keys,
)
from courtledger.session import (
    checkpoint_as_table,
    releasing_shuffles,
    get_shuffle_partitions,
)

# Approximate shingle limit per cell. Sets per cell is the per-task count, clamped to these bounds.
_SHINGLES_PER_CELL = 1 << 20
_FEWEST_CELL_SETS, _MOST_CELL_SETS = 96, 512

# A cell ID packs the band, an in-core flag and the part index, which takes this many low bits.
_PART_BITS = 32

# Classes sampled per block. The centre consists of the shingles found in a majority of them.
_CENTRE_SAMPLE_SIZE = 9


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    sets_per_cell: int | None = None,
) -> DataFrame:
    """Return n_shingles, component_id and n_links (match count) for each (doc_id, text) row.

    ``component_id`` is the smallest ID in the row's connected component. Shingles are compared by
    64-bit hash. Null texts and texts without words have no shingles and no links. Repeated rows
    count as ordinary duplicates. Rows with a null ID have no links and no component. If an ID has
    several different texts, one is chosen deterministically to represent all its rows. Other
    columns are ignored. ``sets_per_cell`` overrides the cell size and does not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    with releasing_shuffles(docs.sparkSession):
        sketches = checkpoint_as_table(
            with_fields(docs, _compute_sketch(similarity)).drop("text")
        )
        members = checkpoint_as_table(_group_identical_sets(sketches))
        is_representative = F.col("doc_id") == F.col("class_id")
        classes = disable_broadcast(members.filter(is_representative).drop("class_id"))
        blocks = checkpoint_as_table(
            _assign_blocks(classes, sketches).join(classes, "doc_id")
        )
        sets_per_task = blocks.count() // get_shuffle_partitions(docs.sparkSession)
        sets_per_cell = sets_per_cell or min(
            max(sets_per_task, _FEWEST_CELL_SETS), _MOST_CELL_SETS
        )
        sets = checkpoint_as_table(_with_shingles(blocks, docs, similarity))
        cores = _find_block_cores(sets, similarity, sets_per_cell)
        tiles = _assign_tiles(blocks, cores, similarity, sets_per_cell)
        tiled_sets = sets.join(disable_broadcast(tiles), "doc_id")
        edges = checkpoint_as_table(
            _compare_tiles(tiled_sets, similarity).unionByName(
                _link_core_cliques(cores)
            )
        )
        roots = find_connected_components(edges.select("doc_id", "root")).toDF(
            "class_id", "root"
        )

    degrees = edges.groupBy(F.col("doc_id").alias("class_id")).agg(
        F.sum("links").alias("links")
    )
    class_stats = degrees.join(disable_broadcast(roots), "class_id", "left")
    member_stats = join_summary(
        members, disable_broadcast(class_stats), ["class_id"], "left"
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(disable_broadcast(member_stats.drop("n_shingles")), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "class_id", "doc_id").alias("component_id"),
            n_links.alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per component from :func:`find_near_duplicates`, preserving the input columns.

    The row with the smallest ID is kept, with ties broken by text in ascending order. All rows
    with a null ID are kept.
    """
    is_duplicate = F.col("doc_id") != F.col("component_id")
    affected = checkpoint_as_table(
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id", "component_id")
        .count()
        .filter(F.col("doc_id").isNotNull() & (is_duplicate | (F.col("count") > 1)))
    )
    affected_ids = affected.select("doc_id")
    candidates, unaffected = split_by_keys(docs, affected_ids)
    deduplicated = unaffected.unionByName(
        candidates.join(disable_broadcast(affected_ids), "doc_id", "left_anti")
    )
    repeated_ids = affected.filter(~is_duplicate).select("doc_id")
    if not repeated_ids.isEmpty():
        packed = _filter_by_ids(docs, repeated_ids).select(
            "doc_id", "text", F.struct("*").alias("row")
        )
        deduplicated = deduplicated.unionByName(
            first_row(packed, ["doc_id"], ["text"]).select("row.*")
        )
    return deduplicated.select(*map(quoted, docs.columns))


def _filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose doc_id is in ``ids``, prefiltering to reduce the shuffle."""
    return prefilter_by_keys(rows, ids).join(
        disable_broadcast(ids), "doc_id", "left_semi"
    )


def _to_int64_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(values) for values in arrays])
    return to_list_array(offsets, np.concatenate(arrays).view(np.int64))


def _compute_sketch(similarity: SimilaritySettings) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, similarity.shingle_words)
        signature_arrays, quorums = zip(
            *(signatures(shingles, similarity) for shingles in sets)
        )
        return records(
            n_shingles=[len(shingles) for shingles in sets],
            fingerprint=[fingerprint(shingles) for shingles in sets],
            signatures=_to_int64_lists(signature_arrays),
            quorum=list(quorums),
        )

    schema = (
        "n_shingles bigint, fingerprint binary, signatures array<bigint>, quorum bigint"
    )
    return map_texts("text", sketch_batch, schema)


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each ID to its class: the smallest ID with the same shingle set, and the row count."""
    sets_by_id = (
        sketches.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("n_shingles", "fingerprint")).alias("set"),
            F.count("*").alias("rows"),
        )
        .select("doc_id", "set.*", "rows")
        .filter(F.col("n_shingles") > 0)
    )
    classes = sets_by_id.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), F.sum("rows").alias("copies")
    )
    return join_summary(sets_by_id, disable_broadcast(classes), ["fingerprint"]).drop(
        "rows"
    )


def _assign_blocks(classes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Assign a ``block`` to each class that shares enough signatures with other classes."""
    signature = F.explode("signatures").alias("signature")
    is_hot = HotGroups.among(sketches.select(signature), ["signature"]).hold_row()
    # Hot signatures are known to be shared, so salt them with doc_id to avoid partition skew.
    class_count = F.count("*").over(
        Window.partitionBy("signature", F.when(is_hot, F.col("doc_id")))
    )
    class_sketches = sketches.join(classes, ["doc_id", "fingerprint"], "left_semi")
    quorums = sketches.groupBy("doc_id").agg(F.min("quorum").alias("quorum"))
    candidates = checkpoint_as_table(
        class_sketches.dropDuplicates(["doc_id", "fingerprint"])
        .select("doc_id", signature)
        .withColumn("is_shared", is_hot | (class_count > 1))
        .filter("is_shared")
        .groupBy("doc_id")
        .agg(F.collect_list("signature").alias("signatures"))
        .join(disable_broadcast(quorums), "doc_id")
        .filter(F.size("signatures") >= F.col("quorum"))
    )
    roots = find_connected_components(_link_by_rare_signatures(candidates))
    endpoints = F.explode(F.array("node", "root")).alias("doc_id")
    return roots.select(endpoints, F.col("root").alias("block")).distinct()


def _link_by_rare_signatures(candidates: DataFrame) -> DataFrame:
    """Link each class to the smallest ID per signature, skipping its ``quorum - 1`` most common.

    Similar sets share at least ``quorum`` signatures, so both keep their rarest shared one. Common
    signatures come from boilerplate and would merge more and more of a growing corpus into one block.
    """
    shared_signatures = candidates.select(
        "doc_id", "quorum", F.explode("signatures").alias("signature")
    )
    signature_stats = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("holders", "signature", "first")))
    target_ids = F.slice(
        "by_rarity.first", 1, (F.size("by_rarity") - F.col("quorum") + 1).cast("int")
    )
    return (
        join_summary(
            shared_signatures, disable_broadcast(signature_stats), ["signature"]
        )
        .groupBy("doc_id", "quorum")
        .agg(by_rarity.alias("by_rarity"))
        .select("doc_id", F.explode(F.array_distinct(target_ids)).alias("first"))
    )


def _with_shingles(
    blocks: DataFrame, docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Recompute shingles for the classes in ``blocks``, which is cheaper than storing every set."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, similarity.shingle_words)
        return records(
            found=[fingerprint(shingles) for shingles in sets],
            shingles=_to_int64_lists(sets),
        )

    texts = prefilter_by_keys(docs, blocks.select("doc_id")).join(
        disable_broadcast(blocks), "doc_id"
    )
    sets = with_fields(
        texts, map_texts("text", shingle_batch, "found binary, shingles array<bigint>")
    )
    matching_shingles = F.when(
        F.col("found") == F.col("fingerprint"), F.col("shingles")
    )
    return sets.groupBy("doc_id", "block", "copies").agg(
        F.any_value(matching_shingles, True).alias("shingles")
    )


def _find_block_cores(
    sets: DataFrame, similarity: SimilaritySettings, sets_per_cell: int
) -> DataFrame:
    """Find the classes within half the distance threshold of each large block's centre.

    Jaccard distance obeys the triangle inequality, so any two of them match, whatever the centre.
    """
    sample_ids = checkpoint_as_table(
        sets.groupBy("block", F.pmod(F.xxhash64("doc_id"), F.lit(_CENTRE_SAMPLE_SIZE)))
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
        .withColumn("block_size", F.sum("n").over(Window.partitionBy("block")))
        .filter(F.col("block_size") > sets_per_cell)
        .select("doc_id")
    )
    centres = checkpoint_as_table(
        _filter_by_ids(sets, sample_ids)
        .select("block", F.explode("shingles").alias("shingle"))
        .groupBy("block", "shingle")
        .count()
        .filter(2 * F.col("count") > _CENTRE_SAMPLE_SIZE)
        .groupBy("block")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    core_similarity = replace(
        similarity, percent=math.ceil((100 + similarity.percent) / 2)
    )
    arrays = (F.array_intersect("shingles", "centre"), "shingles", "centre")
    in_core = core_similarity.holds(*(F.size(array).cast("bigint") for array in arrays))
    core_sets = sets.join(centres, "block").filter(in_core)
    return checkpoint_as_table(core_sets.select("block", "doc_id", "copies"))


def _link_core_cliques(cores: DataFrame) -> DataFrame:
    core_stats = cores.groupBy("block").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all")
    )
    links = (F.col("all") - F.col("copies")).alias("links")
    return join_summary(cores, core_stats, ["block"]).select("doc_id", "root", links)


def _assign_tiles(
    blocks: DataFrame,
    cores: DataFrame,
    similarity: SimilaritySettings,
    sets_per_cell: int,
) -> DataFrame:
    """Assign each class its ``tiles``: pairs of cells, with the smaller cell ID on the left."""
    band = F.col("band")
    size = F.col("n_shingles")
    in_core = F.col("in_core")
    band_starts = F.lit(similarity.band_starts)
    banded = blocks.withColumn(
        "band", F.size(F.filter(band_starts, lambda start: start <= size))
    )
    banded = flag_matches(banded, disable_broadcast(cores), ["doc_id"], "in_core")
    n_parts = F.ceil(
        F.greatest(F.count("*") / sets_per_cell, F.sum(size) / _SHINGLES_PER_CELL)
    )

    def encode_cell_id(part: Column) -> Column:
        return F.shiftleft(2 * band + in_core.cast("bigint"), _PART_BITS) + part

    def needs_tile(other_cell: Column) -> Column:
        return ~in_core | (F.getbit(other_cell, F.lit(_PART_BITS)) == 0)

    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), encode_cell_id)
    adjacent_bands = Window.partitionBy("block").orderBy(band).rangeBetween(-1, 1)
    bands = (
        banded.groupBy("block", band, in_core)
        .agg(n_parts.alias("parts"))
        .withColumn("partners", F.flatten(F.collect_list(cells).over(adjacent_bands)))
        .withColumn("partners", F.filter("partners", needs_tile))
    )
    cell = encode_cell_id(F.pmod(F.xxhash64("doc_id"), F.col("parts")))

    def make_tile(other_cell: Column) -> Column:
        left = F.least(cell, other_cell).alias("left")
        right = F.greatest(cell, other_cell).alias("right")
        return F.struct(left, right, (cell > other_cell).alias("is_right"))

    joined = join_summary(
        banded, disable_broadcast(bands), ["block", "band", "in_core"]
    )
    return joined.select("doc_id", F.transform("partners", make_tile).alias("tiles"))


def _compare_tiles(tiled_sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def compare_tile(members: pa.Table) -> pa.Table:
        return compare(members, members["left"][0] == members["right"][0], similarity)

    tile_keys = ["block", "left", "right"]
    # Repartition explicitly: AQE would coalesce by byte size, which understates the compute cost.
    return (
        tiled_sets.select("doc_id", "copies", "shingles", "block", F.inline("tiles"))
        .repartition(get_shuffle_partitions(tiled_sets.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, TILE_RESULT_SCHEMA)
    )
