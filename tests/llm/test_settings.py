"""Tests that invalid settings raise an error naming the setting instead of corrupting a corpus."""

import math

import pytest

from tests.llm.corpus import documents
from wardbook.llm.mixing import plan_mix
from wardbook.llm.packing import cut_pieces, place_pieces
from wardbook.llm.simhash import drop_near_duplicates
from wardbook.llm.suffix_dedup import remove_repeats


@pytest.mark.parametrize(
    ("operator", "settings", "name"),
    [
        (drop_near_duplicates, {"shingle_words": 0}, "shingle_words"),
        (remove_repeats, {"min_words": 0}, "min_words"),
        (cut_pieces, {"encoder": None, "capacity": 0}, "capacity"),
        (place_pieces, {"capacity": 8, "pool_pieces": -1}, "pool_pieces"),
        (plan_mix, {"weights": [2, -1]}, "weight"),
        (plan_mix, {"weights": {"web": math.nan}}, "weight"),
        (plan_mix, {"weights": {}}, "number_of_weights"),
        (plan_mix, {"weights": [1], "share": -1}, "share"),
        (plan_mix, {"weights": [1], "max_epochs": 0}, "max_epochs"),
    ],
)
def test_rejects_invalid_setting(spark, operator, settings, name):
    docs = documents(spark, [], "doc_id long, text string, source string")
    with pytest.raises(ValueError, match=f"^{name} must be at least"):
        operator(docs, **settings)
