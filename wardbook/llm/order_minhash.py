"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Standard MinHash treats a text as a set. Order MinHash numbers the occurrences of each k-mer, and
each signature slot hashes its lowest-ranked k-mers in text order. Moving or repeating passages
therefore changes the signature, just as it changes the edit distance.

The signature is a single column expression. It needs no shuffle or Python UDF, and holds one text
in memory at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.steps import SPACE, count_below, let, text_or_empty

_HALF_BITS = 32


def signature(
    text: Column | str, k: int = 2, slot_bits: int = 6, tuple_size: int = 2
) -> Column:
    """Compute a text's Order MinHash signature as an array of `2 ** slot_bits` integers.

    A k-mer is `k` consecutive words; a text with fewer words is a single k-mer. One hash both
    assigns k-mer occurrences to slots and ranks them within each slot (one-permutation hashing),
    so the cost per word does not grow with the number of slots. Empty slots hold 0, and a null,
    empty or blank text has an all-zero signature.
    """
    words = F.array_remove(F.split(text_or_empty(text), SPACE), "")
    kmers = let(words, lambda bound_words: _sorted_kmers(bound_words, k))
    ranked = let(kmers, _rank_occurrences)
    return let(
        ranked, lambda bound_ranked: _slot_hashes(bound_ranked, slot_bits, tuple_size)
    )


def _pair(high: Column, low: Column) -> Column:
    """Pack two integers into a long that sorts by `high` first.

    Spark sorts longs much faster than structs.
    """
    return F.shiftleft(high.cast("long"), _HALF_BITS).bitwiseOR(low)


def _high_bits(pair: Column) -> Column:
    return F.shiftrightunsigned(pair, _HALF_BITS)


def _low_bits(pair: Column) -> Column:
    return pair.bitwiseAND((1 << _HALF_BITS) - 1)


def _sorted_kmers(words: Column, k: int) -> Column:
    """Return packed (hash, position) pairs, sorted so that duplicate k-mers are adjacent."""

    def encode_kmer(word: Column, position: Column) -> Column:
        return _pair(
            F.hash(word, *(F.get(words, position + i) for i in range(1, k))), position
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.lit(1)))
    return F.sort_array(F.transform(start_words, encode_kmer))


def _rank_occurrences(kmers: Column) -> Column:
    """Return sorted (rank, position) pairs, where rank hashes a k-mer and its occurrence number."""

    def rank_kmer(kmer: Column, index: Column) -> Column:
        is_repeat = _high_bits(F.get(kmers, index - 1)) == _high_bits(kmer)
        first_index = count_below(kmers, kmer.bitwiseAND(-1 << _HALF_BITS))
        occurrence = F.when(is_repeat, index - first_index).otherwise(0)
        return _pair(F.hash(_high_bits(kmer), occurrence), _low_bits(kmer))

    return F.sort_array(F.transform(kmers, rank_kmer))


def _slot_hashes(ranked: Column, slot_bits: int, tuple_size: int) -> Column:
    """Hash each slot's `tuple_size` smallest ranks in text order.

    A rank's top bits determine its slot, so the smallest ranks can be found by binary search.
    """
    shift = 2 * _HALF_BITS - slot_bits

    def hash_slot(slot: Column) -> Column:
        candidates = F.slice(
            ranked, count_below(ranked, F.shiftleft(slot, shift)) + 1, tuple_size
        )
        smallest = F.filter(candidates, lambda pair: F.shiftright(pair, shift) == slot)
        by_position = F.sort_array(
            F.transform(smallest, lambda x: _pair(_low_bits(x), _high_bits(x)))
        )
        return F.aggregate(
            by_position, F.lit(0), lambda acc, pair: F.hash(acc, _low_bits(pair))
        )

    half_num_slots = F.lit(1 << slot_bits - 1).cast("long")
    return F.transform(F.sequence(-half_num_slots, half_num_slots - 1), hash_slot)


def signature_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the fraction of matching slots, ignoring slots that are empty in both signatures.

    Two empty texts have similarity 1.
    """
    slot_matches = F.array_compact(
        F.zip_with(a, b, lambda x, y: F.when((x != 0) | (y != 0), x == y))
    )

    def compute_match_ratio(matches: Column) -> Column:
        return F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches))

    return F.coalesce(let(slot_matches, compute_match_ratio), F.lit(1.0))


def signature_to_hex(slots: Column | str) -> Column:
    """Format a signature as a hexadecimal string with eight digits per slot."""
    hex_slots = F.transform(slots, lambda slot: F.lpad(F.hex(_low_bits(slot)), 8, "0"))
    return F.lower(F.array_join(hex_slots, ""))


def fingerprint_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **signature_kwargs: int,
) -> DataFrame:
    """Return `doc_id` and `signature` for each row, forwarding `signature_kwargs` to `signature`.

    Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    slots = signature(docs[text_col], **signature_kwargs)
    return docs.select(docs[id_col].alias("doc_id"), slots.alias("signature"))
