"""Tests that token files round-trip token ids and support random access."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows_equal
from wardbook.llm.addressable_codes import CHUNK_WIDTHS, CodeFile, encode
from wardbook.llm.token_files import read_token_files, lookup_tokens, write_token_files
from wardbook.llm.tokenizing import Encoder, resolve_tokenizer_path


class ByteCountingFile:
    def __init__(self, data):
        self.data, self.bytes_read = data, 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.data[offset : offset + size]


def make_mixed_width_ids(count):
    rng = np.random.default_rng(count)
    return (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        "<u4"
    )


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (1, 1, 2, 4, 8, 8, 8)])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 3000])
def test_bulk_and_individual_reads_return_original_ids(widths, count):
    ids = make_mixed_width_ids(count)
    code_file = CodeFile(pa.BufferReader(encode(ids, widths)))
    assert code_file.read_all().tolist() == list(code_file) == ids.tolist()


def test_random_access_reads_few_bytes_from_large_file():
    ids = np.append(make_mixed_width_ids(200_000), np.uint32(2**32 - 1))
    file = ByteCountingFile(encode(ids))
    assert CodeFile(file)[200_000] == 2**32 - 1
    assert file.bytes_read < 400


def test_small_ids_take_one_byte():
    assert len(encode(np.arange(256, dtype="<u4"))) == 16 + 256


def test_rejects_wrong_file_format_and_insufficient_chunk_widths():
    with pytest.raises(ValueError, match="not a file of"):
        CodeFile(pa.BufferReader(b"PAR1 and more"))
    with pytest.raises(ValueError, match="cover 32 bits"):
        encode(make_mixed_width_ids(1), (8, 8))


def test_edge_case_documents_round_trip_in_order(spark, tmp_path):
    path = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = make_edge_case_documents()
    write_token_files(
        documents(spark, rows),
        Encoder(spark, tokenizer_path, 1),
        path,
        shard_tokens=900,
    )
    stored_rows = sorted(
        read_token_files(spark, path).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        expected,
    )
    sorted_doc_ids = [None, *sorted(doc_id for doc_id, _ in rows if doc_id is not None)]
    assert [row.doc_id for row in stored_rows] == sorted_doc_ids
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]

    shards = sorted((tmp_path / "shards").glob("*.dac"))
    concatenated_ids = b"".join(
        CodeFile(pa.OSFile(str(shard))).read_all().tobytes() for shard in shards
    )
    assert len(shards) > 5 and concatenated_ids == b"".join(
        row.ids for row in stored_rows
    )

    lookup_keys = [
        (doc_id, position)
        for doc_id in (0, 3, 29, 999)
        for position in (-1, 0, 1, 100_000)
    ]
    assert_rows_equal(
        lookup_tokens(
            spark.createDataFrame(lookup_keys, "doc_id int, position int"), path
        ),
        [
            (doc_id, position, ids[position])
            for doc_id, ids in expected
            for lookup_doc_id, position in lookup_keys
            if lookup_doc_id == doc_id and 0 <= position < len(ids)
        ],
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    encoder = Encoder(spark, resolve_tokenizer_path("word_bpe_49k.json"), 1)
    write_token_files(documents(spark, []), encoder, str(tmp_path))
    assert_rows_equal(read_token_files(spark, str(tmp_path)), [])
