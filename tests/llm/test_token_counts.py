"""Tests that the automaton's token counts match greedy longest-match-first tokenization."""

import random
import re
import string
from itertools import product

from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows_equal
from wardbook.llm.token_counts import PieceCounter, count_tokens, read_vocabulary
from wardbook.llm.tokenizing import resolve_tokenizer_path


def greedy_tokenize(word, vocabulary, max_piece_length=20):
    num_pieces, start = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        stops = range(min(len(word), start + max_piece_length), start, -1)
        stop = next(
            (stop for stop in stops if prefix + word[start:stop] in vocabulary), None
        )
        if stop is None:
            return 0
        num_pieces, start = num_pieces + 1, stop
    return num_pieces


def test_short_word_counts_match_greedy_for_random_vocabularies():
    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("abc", repeat=size)
    ]
    pieces = [
        prefix + word for word in words if len(word) <= 4 for prefix in ("", "##")
    ]
    rng = random.Random(0)
    for _ in range(40):
        vocabulary = {
            p for p in pieces if rng.random() < 0.8 / len(p.strip("#")) ** 1.5
        }
        counter = PieceCounter(vocabulary)
        assert list(map(counter.count, words)) == [
            greedy_tokenize(w, vocabulary) for w in words
        ]


def test_long_partial_match_does_not_take_quadratic_time():
    counter = PieceCounter(["a", "##a", "##" + "a" * 20_000 + "b"])
    assert counter.count("a" * 200_000) == 200_000


def test_reads_text_vocabulary_with_one_piece_per_line(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n")
    assert (
        PieceCounter(read_vocabulary(str(tmp_path / "vocab.txt"))).count("undodo") == 3
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    vocabulary = set(read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model")))

    def compute_expected_counts(text):
        spaced_text = re.sub(
            f"[{re.escape(string.punctuation)}]", r" \g<0> ", text or ""
        )
        piece_counts = [
            greedy_tokenize(word.decode(), vocabulary)
            for word in spaced_text.encode().split()
        ]
        return (
            len(piece_counts),
            sum(max(n, 1) for n in piece_counts),
            piece_counts.count(0),
        )

    rows = make_edge_case_documents()
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    assert any(num_unknown for *_, num_unknown in expected)
    assert_rows_equal(count_tokens(documents(spark, rows), vocabulary), expected)


def test_handles_empty_input_and_null_text(spark):
    assert_rows_equal(count_tokens(documents(spark, []), ["a"]), [])
    assert_rows_equal(count_tokens(documents(spark, [(1, None)]), []), [(1, 0, 0, 0)])
