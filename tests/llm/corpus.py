"""Test document generators. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "  padded \n\n\nlines\r\nand\ttabs  ",
    "It's 12.5% (really!), isn't it?",
    "ÉCOLE Straße ΟΔΟΣ İ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 日本語 😀",
    "no\xa0 break\x85 next\u3000 wide\u2003\n end\0nul\x1c sep",
    "a special  <|endoftext|>\n\n<|startoftext|> token.",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key size epoch doc score fingerprint root text_hash cut spans seed number length ids "
    "start _range _slice"
).split()


def prose(seed: int, num_words: int, letters: str = "abcdefghé") -> str:
    """Generate a text of random words in which repeated n-grams are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, null, negative and duplicate ids, and a duplicate row."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 30 * n) for n in range(1, 20)),
        prose(0, 70_000),
        "x" * 20_000,
    ]
    rows = list(enumerate(texts))
    return [*rows, (None, "no id"), (-7, "negative"), (3, "same id"), rows[14]]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with an extra column per conflicting name."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def assert_preserves_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result keeps the input's schema and the values of its extra columns."""
    assert result_df.dtypes == input_df.dtypes
    assert set(result_df.select(CONFLICTING_COLUMN_NAMES).first()) == {"extra"}
