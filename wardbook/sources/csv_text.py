"""Parse CSV files delivered as table rows, with each file's full text in `content`.

Spark's CSV reader assumes one header for all input and does not expose per-record field counts.
Here each file has its own header, and records with too few fields must be distinguished from those
with too many, so the text is parsed with regular expressions. Possessive quantifiers keep matching
linear in time and avoid stack growth regardless of field length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import replace_missing_with_null

ACCEPTED = "accepted"
BAD_HEADER = "bad_header"
EMPTY = "empty"

_RECORDS_PER_BLOCK = 1000

# A quote is special only at the start of a field, and a carriage return only before a line feed.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_END_PATTERN = r"(?:\r?\n|\z)"
# Matches the next record, skipping a byte order mark at the start of the file and any blank lines.
_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?: *+\r?\n)*+(?! *+\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+){_LINE_END_PATTERN}"


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    quote = F.lit('"')
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = F.startswith(field, quote) & F.endswith(field, quote)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), quote)).otherwise(field)


def split_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split files into records and validate each header against the expected columns.

    Returns one row per record with its `record_number` (0 for the header), raw `record` text and
    `fields`, plus the file's other columns, `verdict` and the `positions` of the expected columns.
    An empty file produces one row with a null record.

    Only the splitting step needs the whole file. Records are then repartitioned in blocks, so a
    very large file does not skew the remaining work onto a single task.
    """
    header_text = F.regexp_extract("content", _RECORD_PATTERN, 1)
    expected = F.lit(list(columns))
    is_valid = F.sort_array("header") == F.sort_array(expected)
    verdict = (
        F.when(is_valid, ACCEPTED).when(header_text == "", EMPTY).otherwise(BAD_HEADER)
    )
    positions = F.transform(
        expected, lambda name: F.array_position("header", name).cast("int")
    )
    records = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 1)
    return (
        files.withColumn("header", F.transform(split_fields(header_text), unquote))
        .withColumns({"verdict": verdict, "positions": positions})
        .select("*", F.posexplode_outer(records).alias("record_number", "record"))
        .drop("content", "header")
        .repartition("file_id", F.expr(f"record_number div {_RECORDS_PER_BLOCK}"))
        .withColumn("fields", split_fields(F.col("record")))
    )


def parse_accepted_rows(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the records of accepted files into columns by header name, keeping `file_id`.

    Missing trailing fields become null. Records with too many fields are dropped.
    """
    valid_records = records.filter(
        f"verdict = '{ACCEPTED}' AND record_number > 0 AND size(fields) <= {len(columns)}"
    )
    unquoted = valid_records.withColumn("cells", F.transform("fields", unquote))
    column_exprs = [
        f"get(cells, positions[{i}] - 1) AS `{name}`" for i, name in enumerate(columns)
    ]
    return replace_missing_with_null(
        unquoted.selectExpr("file_id", *column_exprs), columns
    )


def rejected_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return records with too many fields or from rejected files, each with a `reason`."""
    return records.filter(
        f"verdict != '{ACCEPTED}' OR size(fields) > {len(columns)}"
    ).selectExpr(
        "file_id",
        f"if(verdict = '{ACCEPTED}', 'too_many_fields', verdict) AS reason",
        "record_number",
        "record",
    )


def audit_files(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's `verdict` and, if accepted, its total, short and long record counts."""
    conditions = {
        "num_records": "record_number > 0",
        "short_records": f"size(fields) < {len(columns)}",
        "long_records": f"size(fields) > {len(columns)}",
    }
    return records.groupBy("file_id", "file_name", "verdict").agg(
        *(
            F.expr(f"if(verdict = '{ACCEPTED}', count_if({condition}), NULL) AS {name}")
            for name, condition in conditions.items()
        )
    )
