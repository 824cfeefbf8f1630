"""Split large CSV files into records in parallel, even when fields contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field. However, each line is
a simple state transition: it preserves the quote state, toggles it, or resets it to a fixed value.
Composing transitions within each split, then across a file's splits, gives every line's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardbook.functions.text import matches

# A quote only opens a quoted value at the start of a field.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_COMPLETE_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_COMPLETE_FIELD_PATTERN})*+"{_QUOTED_CONTENT_PATTERN}'

_SPLIT_KEYS = ["file", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` as text with an `is_header` flag. Supports LF and CRLF line endings."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )
    open_if_unquoted = matches("text", _UNCLOSED_QUOTE_PATTERN)
    open_if_quoted = matches(F.concat(F.lit('"'), "text"), _UNCLOSED_QUOTE_PATTERN)
    transitions = lines.withColumns(
        {"opens": open_if_unquoted, "settles": open_if_unquoted == open_if_quoted}
    )
    split_window = Window.partitionBy(_SPLIT_KEYS).orderBy("place")
    file_window = Window.partitionBy("file").orderBy("split", "place")
    cumulative = _accumulate_quote_state(transitions, split_window)

    last_line = F.max(F.struct("place", "opens", "settles")).alias("last")
    splits = _accumulate_quote_state(
        cumulative.groupBy(_SPLIT_KEYS).agg(last_line).select(*_SPLIT_KEYS, "last.*"),
        file_window,
    )
    initial_states = splits.select(
        *_SPLIT_KEYS, F.lag("opens", 1, False).over(file_window).alias("enters_open")
    )
    line_states = cumulative.join(initial_states, _SPLIT_KEYS).withColumn(
        "ends_open", F.expr("opens != (enters_open AND NOT settles)")
    )
    starts_open = F.coalesce(F.lag("ends_open").over(split_window), "enters_open")
    record_lines = (
        line_states.withColumn("starts_open", starts_open)
        .filter(F.col("starts_open") | ~F.col("text").isin("", "\r"))
        .withColumn(
            "is_header",
            (F.col("split") == 0) & (F.row_number().over(split_window) == 1),
        )
    )
    fragments = _merge_continuation_lines(record_lines, split_window, _SPLIT_KEYS)

    # Only a split's first and last fragments can belong to a record that spans splits.
    is_partial = F.col("starts_open") | F.col("ends_open")
    reassembled = _merge_continuation_lines(
        fragments.filter(is_partial), file_window, ["file"]
    )
    record = F.regexp_replace("text", r"\r\z", "").alias("record")
    return (
        fragments.filter(~is_partial)
        .unionByName(reassembled)
        .select(record, "is_header")
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition through that row.

    `opens` is whether the text ends inside quotes when it starts outside them. When it starts
    inside quotes, the end state is the same if `settles` is true, and the opposite otherwise.
    """
    flips_before_reset = F.when(F.col("settles"), F.expr("flips - int(opens)"))
    return (
        transitions.withColumn("flips", F.count_if("opens").over(window))
        .withColumn("void", F.max(flips_before_reset).over(window))
        .withColumn("opens", F.expr("(flips - coalesce(void, 0)) % 2 = 1"))
        .withColumn("settles", F.isnotnull("void"))
        .drop("flips", "void")
    )


def _merge_continuation_lines(
    lines: DataFrame, window: WindowSpec, partition_keys: list[str]
) -> DataFrame:
    """Append each line that starts inside a quoted field to the previous line."""
    first_line_columns = ["split", "place", "starts_open", "is_header"]
    parts = F.sort_array(
        F.collect_list(F.struct(*first_line_columns, "ends_open", "text"))
    )
    return (
        lines.withColumn("number", F.count_if(~F.col("starts_open")).over(window))
        .groupBy(*partition_keys, "number")
        .agg(parts.alias("parts"))
        .selectExpr(
            "file",
            *(f"parts[0].{name} AS {name}" for name in first_line_columns),
            "element_at(parts, -1).ends_open AS ends_open",
            r"array_join(parts.text, '\n') AS text",
        )
    )
