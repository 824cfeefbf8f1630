"""Tests that the predefined queries match Python and SQL references on the sample tables."""

import math
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_simhash import reference_simhash
from tests.support import PLAIN_SQL, assert_rows_equal
from wardbook.llm import queries
from wardbook.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def texts(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] for row in table.to_pylist()}


def encode_texts(texts, tokenizer_file, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id], "<u4"
        )
        for doc_id, text in texts.items()
    }


def test_packed_sequence_count_is_near_lower_bound(spark, small_dir, texts):
    tokens_by_doc = encode_texts(texts, "byte_bpe_50k.json", 0)
    pieces = queries.packed_sequences(spark, small_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces})
        <= math.ceil(total_tokens / 2048) + 1
    )


def test_stored_token_ids(spark, small_dir, texts):
    tokens_by_doc = encode_texts(texts, "word_bpe_49k.json", 1)
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert_rows_equal(
        queries.stored_token_ids(spark, small_dir),
        [
            (doc_id, next(offsets), len(ids), zlib.crc32(ids))
            for doc_id, ids in tokens_by_doc.items()
        ],
    )


def test_near_duplicates_returns_unsigned_fingerprints(spark, small_dir, texts):
    assert_rows_equal(
        queries.near_duplicates(spark, small_dir).drop("component_id"),
        [
            (doc_id, f"{reference_simhash(text) % 2**64:016x}")
            for doc_id, text in texts.items()
        ],
    )


def test_nearest_embeddings_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{small_dir}/embeddings.parquet")
        )
        expected = connection.sql(PLAIN_SQL.statement("nearest_embeddings")).fetchall()
    assert expected
    assert_rows_equal(queries.nearest_embeddings(spark, small_dir), expected)
