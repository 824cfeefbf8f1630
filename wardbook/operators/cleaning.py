"""Cleaning a table of raw text by a declared recipe, and accounting for what that changes.

The steps always run in this order:

1. Drop sparse rows, judged on the raw text, so junk still counts as present.
2. Turn missing cells into null and convert the others; what does not convert becomes null.
3. Fill nulls. Statistics cover all rows left by step 1.
4. If the recipe says so, drop the rows that still hold a null.

Statistics are scalar subqueries, so those of columns that a query does not read never run. Where
they are sure to be needed, `settle` works out all of them in one pass instead.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import (
    count_missing,
    is_missing,
    is_present,
    is_missing_sql,
    or_null,
)
from wardbook.functions.parsing import Parser
from wardbook.operators.frames import union_all
from wardbook.operators.quantiles import (
    GENERAL_RESOLUTIONS,
    median_of_counts,
    medians_and_modes,
    mode_of_counts,
    value_counts,
)

KEPT = "kept"
SPARSE = "sparse"
INCOMPLETE = "incomplete"

AUDIT_SCHEMA = (
    "rows_in bigint, sparse_dropped bigint, incomplete_dropped bigint, rows_out bigint, "
    "columns array<struct<column_name string, nulls_before bigint, nulls_after bigint>>"
)

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Constant:
    """Fill with a fixed value. None stands for a statistic that does not exist."""

    value: str | float | date | None
    method = "constant"


@dataclass(frozen=True)
class Median:
    """Fill with the column's exact median."""

    search: Sequence[int] = GENERAL_RESOLUTIONS
    method = "median"

    def compute(self, counts: DataFrame) -> DataFrame:
        return median_of_counts(counts, self.search)


@dataclass(frozen=True)
class Mode:
    """Fill with the column's most frequent value, the smallest on ties."""

    method = "mode"

    def compute(self, counts: DataFrame) -> DataFrame:
        return mode_of_counts(counts)


Fill = Constant | Median | Mode


@dataclass(frozen=True)
class CleaningConfig:
    """How one table is cleaned. Columns that it does not mention further keep their text.

    `parsers` give columns their type, and must refuse the missing-value tokens like other junk.
    `spellings` rewrite text that is present. `flags` names the columns from `auditing` that the
    raw rows carry, whose tests are then not repeated.
    """

    columns: Sequence[str]
    parsers: Mapping[str, Parser] = field(default_factory=dict)
    spellings: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    fills: Mapping[str, Fill] = field(default_factory=dict)
    drop_incomplete: bool = False
    max_missing_percent: int = 70
    flags: Sequence[str] = ()

    @property
    def max_missing(self) -> int:
        """The most missing cells that a row may have."""
        return len(self.columns) * self.max_missing_percent // 100

    @property
    def unfilled(self) -> list[str]:
        """The columns whose nulls stay."""
        return [
            name
            for name in self.columns
            if self.fills.get(name) in (None, Constant(None))
        ]

    @property
    def statistics(self) -> dict[str, Fill]:
        """The fills that depend on the data."""
        return {
            name: fill
            for name, fill in self.fills.items()
            if not isinstance(fill, Constant)
        }

    def converted(self, name: str) -> Column:
        """A raw column after conversion and before filling."""
        if name in self.parsers:
            return F.when(self.has_value(name), self.parsers[name].read(F.col(name)))
        if name in self.spellings:
            return self.spellings[name](or_null(name))
        return or_null(name)

    def has_value(self, name: str) -> Column:
        """Whether a raw cell converts to something other than null."""
        if f"{name}_usable" in self.flags:
            return F.col(f"{name}_usable")
        return (
            self.parsers[name].accepts(F.col(name))
            if name in self.parsers
            else is_present(name)
        )

    def is_dense(self) -> Column:
        """Whether a raw row's share of missing cells is within the threshold."""
        if "is_dense" in self.flags:
            return F.col("is_dense")
        return count_missing(self.columns) <= self.max_missing


def with_stored_flags(recipe: CleaningConfig) -> CleaningConfig:
    """The recipe for raw rows that were stored with the costly ones of their `auditing` flags."""
    parsed = [
        name
        for name in (*recipe.unfilled, *recipe.statistics)
        if name in recipe.parsers
    ]
    return replace(recipe, flags=("is_dense", *(f"{name}_usable" for name in parsed)))


def drop_sparse_rows(raw: DataFrame, recipe: CleaningConfig) -> DataFrame:
    """Keep the raw rows whose share of missing cells is within the recipe's threshold."""
    return raw.filter(recipe.is_dense())


def fill_value(kept: DataFrame, recipe: CleaningConfig, name: str) -> Column:
    """What the nulls of a column are filled with, given the raw rows that are not sparse."""
    fill = recipe.fills[name]
    if isinstance(fill, Constant):
        return F.lit(fill.value)
    return fill.compute(
        value_counts(kept.withColumn(name, recipe.converted(name)), name)
    ).scalar()


def resolve_fill_values(
    tables: Sequence[tuple[DataFrame, CleaningConfig]],
    columns: Collection[str] | None = None,
) -> list[CleaningConfig]:
    """The recipes, with the statistics of their raw tables worked out and put in as constants.

    Each table is scanned once, however many of its numbers and dates are filled, and all tables
    share the few jobs that follow. With `columns`, the others stay as they are.
    """
    series, cells = [], []
    for index, (raw, recipe) in enumerate(tables):
        names = [
            name for name in recipe.statistics if columns is None or name in columns
        ]
        if not names:
            continue
        typed = drop_sparse_rows(raw, recipe).select(
            [recipe.converted(n).alias(n) for n in names]
        )
        entries = []
        for name, kind in typed.dtypes:
            number = f"unix_date(`{name}`)" if kind == "date" else f"`{name}`"
            entries.append(f"({len(series)} AS series, double({number}) AS cell)")
            series.append((index, name, kind, isinstance(recipe.fills[name], Median)))
        cells.append(typed.selectExpr(f"inline(array({', '.join(entries)}))"))
    if not series:
        return [recipe for _, recipe in tables]

    wanted = {number for number, (*_, is_median) in enumerate(series) if is_median}
    # The counts keep their lineage, so those of a lost executor are simply taken again.
    counts = value_counts(union_all(cells), "cell", ["series"]).persist()
    try:
        medians, modes = medians_and_modes(counts, wanted)
    finally:
        counts.unpersist()
    fills = [dict(recipe.fills) for _, recipe in tables]
    for number, (index, name, kind, is_median) in enumerate(series):
        value = (medians if is_median else modes).get(number)
        is_day = kind == "date" and value is not None
        fills[index][name] = Constant(_EPOCH + timedelta(value) if is_day else value)
    return [
        replace(recipe, fills=own)
        for (_, recipe), own in zip(tables, fills, strict=True)
    ]


def _can_fill(kept: DataFrame, recipe: CleaningConfig, name: str) -> Column:
    """Whether a statistic exists. One value proves it, which is far cheaper than computing it."""
    return kept.filter(recipe.has_value(name)).exists()


def clean(
    raw: DataFrame, recipe: CleaningConfig, columns: Sequence[str] | None = None
) -> DataFrame:
    """The clean, typed rows, or some of their `columns`.

    A recipe whose fills are all constant also cleans a stream.
    """
    kept = drop_sparse_rows(raw, recipe)
    rows = _drop_incomplete_rows(raw, kept, recipe) if recipe.drop_incomplete else kept

    def final(name: str) -> Column:
        if name in recipe.fills:
            return F.coalesce(recipe.converted(name), fill_value(kept, recipe, name))
        if recipe.drop_incomplete and name in recipe.parsers:
            return recipe.parsers[name].read(F.col(name))
        return recipe.converted(name)

    columns = columns or recipe.columns
    return rows.withColumns({name: final(name) for name in columns}).select(*columns)


def _drop_incomplete_rows(
    raw: DataFrame, kept: DataFrame, recipe: CleaningConfig
) -> DataFrame:
    # If too few columns can be filled for a complete row to be sparse, that test is skipped,
    # so a query need not read the columns it has no use for.
    rows = raw if len(recipe.fills) <= recipe.max_missing else kept
    for name in recipe.unfilled:
        rows = rows.filter(recipe.has_value(name))
    for name in recipe.statistics:
        rows = rows.filter(_can_fill(kept, recipe, name))
    return rows


def flag_rows(raw: DataFrame, recipe: CleaningConfig) -> DataFrame:
    """The raw rows with their `outcome`, and two flags per column.

    `<column>_missing` is about the raw cell, and `<column>_null` about the cell after filling.
    """
    kept = drop_sparse_rows(raw, recipe)
    still_null = {name: F.lit(False) for name in recipe.fills}
    still_null |= {name: ~_can_fill(kept, recipe, name) for name in recipe.statistics}
    for name in recipe.unfilled:
        still_null[name] = F.when(recipe.has_value(name), False).otherwise(True)
    flagged = raw.withColumns(
        {f"{name}_missing": is_missing(name) for name in recipe.columns}
        | {f"{name}_null": still_null[name] for name in recipe.columns}
    )
    outcome = F.when(~recipe.is_dense(), SPARSE)
    if recipe.drop_incomplete:
        any_null = F.expr(" OR ".join(f"`{name}_null`" for name in recipe.columns))
        outcome = outcome.when(any_null, INCOMPLETE)
    return flagged.withColumn("outcome", outcome.otherwise(KEPT))


def get_dropped_rows(raw: DataFrame, recipe: CleaningConfig) -> DataFrame:
    """Exactly the raw rows that `clean` drops, unchanged, with the reasons.

    `outcome` is 'sparse' or 'incomplete'. Of the columns still null after filling,
    `missing_columns` names those without text and `unparsed_columns` those with unusable text.
    """

    def at_fault(was_missing: bool) -> str:
        names = (
            f"if(`{name}_null` AND `{name}_missing` = {was_missing}, '{name}', NULL)"
            for name in recipe.columns
        )
        return f"concat_ws(',', {', '.join(names)})"

    return (
        flag_rows(raw, recipe)
        .filter(f"outcome != '{KEPT}'")
        .selectExpr(
            *(f"`{name}`" for name in raw.columns),
            "outcome",
            f"{at_fault(True)} AS missing_columns",
            f"{at_fault(False)} AS unparsed_columns",
        )
    )


def audit(raw: DataFrame, recipe: CleaningConfig) -> DataFrame:
    """One row that accounts for a table's cleaning, from a single pass over it.

    It has `rows_in`, `sparse_dropped`, `incomplete_dropped`, `rows_out`, and `columns`: an array
    of `column_name`, `nulls_before` (in all raw rows) and `nulls_after` (in the clean rows).
    """
    flagged, measures = prepare_audit(raw, recipe)
    return flagged.agg(*measures)


def prepare_audit(
    raw: DataFrame, recipe: CleaningConfig, **sums: Column
) -> tuple[DataFrame, list[Column]]:
    """The raw rows with some flags, and the aggregates over them that make up an `audit`.

    They need no statistic, so they can be observed while the rows are written. Each of `sums` is
    added up over the rows that cleaning keeps.
    """
    judged = [*recipe.unfilled, *recipe.statistics]
    usable = {
        f"{name}_usable": F.nvl(recipe.has_value(name), F.lit(False)) for name in judged
    }
    flagged = raw.withColumns({"is_dense": recipe.is_dense(), **usable, **sums})

    can_fill = {
        name: f"count_if(is_dense AND `{name}_usable`) > 0"
        for name in recipe.statistics
    }
    is_kept, any_kept = ["is_dense"], ["true"]
    if recipe.drop_incomplete:
        is_kept += [f"`{name}_usable`" for name in recipe.unfilled]
        any_kept += can_fill.values()

    def over_kept(value: str) -> str:
        total = f"coalesce(sum(if({' AND '.join(is_kept)}, {value}, 0)), 0)"
        return f"if({' AND '.join(any_kept)}, {total}, 0)"

    nulls_after = {
        name: over_kept(f"int(NOT `{name}_usable`)") for name in recipe.unfilled
    }
    nulls_after |= {
        name: f"if({can}, 0, {over_kept('1')})" for name, can in can_fill.items()
    }
    per_column = (
        f"('{name}' AS column_name, count_if({is_missing_sql(name)}) AS nulls_before, "
        f"{nulls_after.get(name, '0L')} AS nulls_after)"
        for name in recipe.columns
    )
    measures = [
        "count(*) AS rows_in",
        "count_if(NOT is_dense) AS sparse_dropped",
        f"count_if(is_dense) - {over_kept('1')} AS incomplete_dropped",
        f"{over_kept('1')} AS rows_out",
        f"array({', '.join(per_column)}) AS columns",
        *(f"{over_kept(name)} AS {name}" for name in sums),
    ]
    return flagged, [F.expr(measure) for measure in measures]
