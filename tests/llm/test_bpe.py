"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtledger.llm import bpe, queries
from courtledger.llm.corpus import VOCABULARY_FILE, load_default_tokenizer
from courtledger.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_single_udf_pass,
    documents,
    collect_sorted_by_id,
    table,
)
from tests.support.tables import (
    assert_same_rows,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return load_default_tokenizer()


def test_corpus_encoding_matches_tiktoken(spark, small, library):
    docs = read_table_rows(small.folder, "documents")
    for doc in docs:
        token_ids = library(doc["text"])
        doc["n_tokens"] = len(token_ids)
        doc["ids_sha256"] = hashlib.sha256(
            ",".join(map(str, token_ids)).encode()
        ).hexdigest()
        doc["decoded_sha256"] = hashlib.sha256(doc["text"].encode()).hexdigest()
    encoded_df = queries.bpe_round_trip(spark, small.folder)
    assert_same_rows(encoded_df, docs)
    assert_single_udf_pass(encoded_df)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aAet1's.é東🙂 \n\t\x00\x1c\x85\xa0 ́") | st.text(), min_size=1)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(library, texts))
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_all_letters_numbers_and_whitespace(
    tokenizer, library
):
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    texts = [f"a{character}'s  {character}1" for character in characters]
    token_ids = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, actual in zip(texts, token_ids) if actual != library(text)
    ] == []


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(
    spark, tokenizer, library
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], "<|endoftext|>", "=" * 5001]
    docs = documents(spark, texts).withColumns(
        {"token_ids": F.lit(1), "decoded": F.lit(2)}
    )
    rows = collect_sorted_by_id(bpe.decode(bpe.encode(docs, tokenizer), tokenizer))
    assert [row["token_ids"] for row in rows] == [library(text or "") for text in texts]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert bpe.encode_and_decode(docs.limit(0), tokenizer).isEmpty()


def test_unknown_ids_decode_to_null(spark, tokenizer, ranks):
    token_id_lists = [[ranks[b"a"]], [], None, [1, None], [-1], [1, 60_000]]
    df = table(spark, "n int, token_ids array<int>", enumerate(token_id_lists))
    decoded = [
        value
        for _, value in collect_sorted_tuples(bpe.decode(df, tokenizer), "n", "decoded")
    ]
    assert decoded == [b"a", b"", None, None, None, None]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50_000])
def test_hash_is_minimal_and_perfect(ranks, size):
    keys = pa.array(list(ranks))
    perfect_hash = PerfectHash(keys[:size])
    assert sorted(perfect_hash.slots(keys[:size])) == list(range(size))
    assert list(perfect_hash.find(keys)) == [*range(size), *[-1] * (len(keys) - size)]
