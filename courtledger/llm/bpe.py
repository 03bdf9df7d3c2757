"""Byte-level BPE encoding and decoding using the ranks from a ``.tiktoken`` file.

Text is split into pre-tokens. Those already in the vocabulary are resolved by a minimal perfect
hash; the rest are merged from bytes, lowest rank first, using a heap over a linked list.
"""

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm.batches import (
    get_byte_buffers,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    records,
)
from courtledger.llm.columns import with_fields
from courtledger.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken splits them as symbols, and token ids must
# stay stable when the regex package adds support for a new script.
_NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4"
    "\ua7dd\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959"
    "\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

# Each distinct pre-token is looked up once per chunk, so larger chunks trade memory for speed.
_CHUNK_BYTES = 1 << 20

# Limits for the per-task merge cache: number of entries, and pre-token length in bytes.
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_LENGTH = 64

_ID_BYTES = 4


def merge(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token to ids in O(n log n). On rank ties, the leftmost pair merges first.

    Each part is identified by its start offset, and ``next_pos`` links it to the next part. A heap
    entry is stale when its span no longer consists of two parts.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(piece[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, size, left
        if left and (rank := get_rank(piece[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < size and (rank := get_rank(piece[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    ids, left = [], 0
    while left < size:
        ids.append(ranks[piece[left : next_pos[left]]])
        left = next_pos[left]
    return ids


class Tokenizer:
    """Byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._packed_ids = pa.array(
            [array("i", [rank]).tobytes() for rank in ranks.values()]
        )
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        self._merged: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHARACTERS).to_pylist()
        pieces_by_text = list(map(self._pre_tokens, texts.to_pylist(), has_newer_chars))
        pieces = (
            pa.chunked_array(pieces_by_text, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        packed, offsets = get_byte_buffers(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        text_offsets = lengths_to_offsets(
            [len(text_pieces) for text_pieces in pieces_by_text]
        )
        return to_list_array(offsets[text_offsets] // _ID_BYTES, packed.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes; null if it is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = pc.binary_join(
            to_list_array(lengths_to_offsets(lengths), tokens), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _pre_tokens(self, text: str, has_newer_chars: bool) -> pa.Array:
        """Split text into pre-tokens, treating ``_NEWER_CHARACTERS`` as symbols."""
        if not has_newer_chars:
            return pa.array(self._pattern.findall(text), pa.binary())
        matches = self._pattern.finditer(regex.sub(_NEWER_CHARACTERS, "\ufffd", text))
        return pa.array(
            [text[match.start() : match.end()] for match in matches], pa.binary()
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed into bytes."""
        index = self._whole_tokens.find(pieces)
        is_missing = index < 0
        get_cached = self._merged.get
        merged = [
            get_cached(p) or self._merge(p)
            for p in pieces.filter(is_missing).to_pylist()
        ]
        index[is_missing] = len(self._packed_ids) + np.arange(len(merged))
        return pa.concat_arrays([self._packed_ids, pa.array(merged, pa.binary())]).take(
            index
        )

    def _merge(self, piece: bytes) -> bytes:
        packed = array("i", merge(piece, self._ranks)).tobytes()
        if len(piece) <= _MAX_CACHED_LENGTH and len(self._merged) < _MAX_CACHE_ENTRIES:
            self._merged[piece] = packed
        return packed


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, replacing any existing column of that name.

    Null or empty text yields no ids, and special tokens are treated as ordinary text. Rows,
    including duplicates, are encoded independently and without a shuffle.
    """
    ids = map_texts("text", tokenizer.encode, "array<int>", _CHUNK_BYTES)
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` to bytes in ``decoded``, replacing any existing column of that name.

    The result is null if the list is null or contains a null or unknown id.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python worker pass."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return records(token_ids=ids, decoded=tokenizer.decode(ids))

    schema = "token_ids array<int>, decoded binary"
    return with_fields(docs, map_texts("text", round_trip, schema, _CHUNK_BYTES))
