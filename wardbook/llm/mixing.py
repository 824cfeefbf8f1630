"""Mix sources to target weights with exact word budgets, using only DataFrame operations.

Documents get pseudorandom hash keys and are range-sorted within their source. Each source's budget
is split into full epochs and a remainder. Prefix sums of the word counts locate the cutoff
document, where the remainder is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.steps import (
    NON_SPACE,
    SPACE,
    require_at_least,
    with_running_totals,
    store,
    text_or_empty,
    wrap_rows_in_struct,
    with_field,
)
from wardbook.operators.joins import salted_lookup

# Either a mapping from source name to weight (unlisted sources get 0), or a sequence of weights
# cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(f"{NON_SPACE}+")).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that provides per-document word allocations and the sampled documents.

    `sources` has one row per source, with its `source_size`, `target`, number of full `epochs`,
    and the `cut_key` and `cut_words` of the cutoff document that ends its final, partial epoch.
    """

    sources: DataFrame
    _sizes: DataFrame
    _keyed: DataFrame
    _text_col: str

    def allocation(self) -> DataFrame:
        """Return the word allocation for each input row.

        Columns: `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source`.
        """
        key, cut_key = F.col("key"), F.col("cut_key")
        remainder = F.when(key < cut_key, F.col("size")).when(
            key == cut_key, F.col("cut_words")
        )
        sampled_words = F.col("epochs") * F.col("size") + remainder.otherwise(0)
        return self._with_source(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each row once per epoch in which it is sampled.

        Each source's cutoff document is truncated in the final, partial epoch.
        """
        text = F.col("row")[self._text_col]
        is_cutoff = F.expr("key <=> cut_key AND cut_words > 0")
        in_partial_epoch = (F.col("key") < F.col("cut_key")) | is_cutoff
        num_copies = F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0)
        prefix_pattern = F.format_string(
            f"^(?:{SPACE}*+{NON_SPACE}++){{%d}}+", "cut_words"
        )
        truncated_text = F.when(
            is_cutoff & (F.col("epoch") > F.col("epochs")),
            F.regexp_substr(text, prefix_pattern),
        )
        return (
            self._with_source(self._keyed)
            .filter(num_copies > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), num_copies)))
            .select(with_field("row", self._text_col, truncated_text.otherwise(text)))
            .select("row.*")
        )

    def _with_source(self, df: DataFrame) -> DataFrame:
        return salted_lookup(
            df, self.sources, "source", match_nulls=True, like=self._sizes
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix with a total budget of `share` times the corpus word count.

    Each source's target is proportional to its weight, capped at `max_epochs` times its size. Any
    shortfall is redistributed to the other sources by weight. Targets are rounded to the nearest
    word, and the result is deterministic for the same rows and seed.

    Null is treated as a separate source, and null or empty texts have size 0. Rows with the same
    id and text share a key and are sampled identically; if the cutoff falls on them, each
    contributes an equal number of words, rounded down. Other columns are preserved regardless of
    name. Each source can span many range partitions, so its size is not limited.
    """
    for weight in weights.values() if isinstance(weights, Mapping) else weights:
        require_at_least(0, weight=weight)
    require_at_least(0, share=share)
    require_at_least(1, max_epochs=max_epochs, number_of_weights=len(weights))
    keyed_docs = wrap_rows_in_struct(
        docs,
        source=docs[source_col],
        key=F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]),
    )
    row = F.col("row")
    sizes = store(
        keyed_docs.select(
            "source",
            "key",
            row[id_col].alias("doc_id"),
            word_count(row[text_col]).alias("size"),
        )
    )
    budgets = store(
        _compute_budgets(_assign_source_weights(sizes, weights), share, max_epochs)
    )
    sources = salted_lookup(
        budgets, store(_find_budget_cutoffs(sizes, budgets)), "source", match_nulls=True
    )
    return MixPlan(store(sources.drop("cut_at")), sizes, keyed_docs, text_col)


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's size, weight and `words_before` (total size of preceding sources)."""
    totals = store(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    order = [F.asc_nulls_last("source")]
    ranked = with_running_totals(
        totals, order, rank=F.lit(1), words_before=F.col("source_size")
    )
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0))
    else:
        weight = F.lit(list(weights))[(F.col("rank") % len(weights)).cast("int")]
    return store(ranked.withColumn("weight", weight.cast("double")))


def _compute_budgets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    word_cap = max_epochs * F.col("source_size")
    target = F.least(
        word_cap, _solve_words_per_weight(sources, share, word_cap) * F.col("weight")
    )
    budgets = sources.withColumns(
        {"target": target, "budget": F.round(target).cast("long")}
    )
    return budgets.selectExpr(
        "source",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "words_before + budget % greatest(source_size, 1) AS cut_at",
    )


def _solve_words_per_weight(
    sources: DataFrame, share: float, word_cap: Column
) -> float:
    """Solve for the words per unit of weight by water-filling.

    The value is increased until the uncapped sources cover the shortfall of the capped ones.
    """
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = word_cap <= words_per_weight * F.col("weight")
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            share * F.sum("source_size")
            - F.sum(F.when(is_capped, word_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _find_budget_cutoffs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's cutoff key and the number of words to take from each row with that key."""
    per_key = sizes.groupBy("source", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    prefix_sums = with_running_totals(
        per_key, [F.asc_nulls_last("source"), "key"], before=F.col("words")
    )
    return (
        salted_lookup(prefix_sums, budgets, "source", match_nulls=True, like=sizes)
        .filter("before <= cut_at AND cut_at < before + words")
        .selectExpr(
            "source", "key AS cut_key", "(cut_at - before) div copies AS cut_words"
        )
    )
