"""Tests that segmented encoding produces the same token IDs as encoding the full text."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from wardbook.llm import segments
from wardbook.llm.tokenizing import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *" " * 8,
    *"\n\n\t\r\xa0\x85\u2003\x1c.,!?'\"()#%-_<|>0189abtheSTRéÉßªµÿ×ΣİЖ日😀\u0301\u0338",
    *["the", "'s", "'ll", "<|endoftext|>"],
]


def make_edge_case_texts():
    rng = random.Random(0)
    return EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(FRAGMENTS, k=n % 40)) for n in range(3000)
    ]


def assert_matches_reference_tokenizer(spark, path):
    texts = make_edge_case_texts()
    batches = Encoder(spark, path, 7).encode(
        [pa.record_batch({"text": pa.array(texts, "binary")})]
    )
    ids = [
        np.frombuffer(row, "<u4").tolist()
        for b in batches
        for row in b["ids"].to_pylist()
    ]
    tokenizer = Tokenizer.from_file(path)
    assert ids == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_edge_cases_with_many_slices_and_full_cache(spark, monkeypatch, name):
    monkeypatch.setattr(segments, "SLICE_BYTES", 5000)
    monkeypatch.setattr(segments, "MAX_REMEMBERED", 1000)
    assert_matches_reference_tokenizer(spark, resolve_tokenizer_path(name))


def test_non_segmentable_tokenizer_falls_back_to_full_text(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_matches_reference_tokenizer(spark, str(tmp_path / "prefixed.json"))
