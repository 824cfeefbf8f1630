"""Read and write CSV files with headers, preserving field text exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardbook.functions.missing import replace_missing_with_null
from wardbook.sources.csv_records import read_records
from wardbook.sources.csv_text import split_fields, unquote
from wardbook.sources.storage import has_file_larger_than

# RFC 4180 quoting. By default, Spark escapes with a backslash, trims whitespace on write, and
# drops a NUL character preceding a quote on read.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark parses each multiline CSV file in a single task. Above this size, it is faster to find the
# record boundaries first, despite the extra scan and shuffle.
MAX_WHOLE_FILE_BYTES = 512 << 20
# Gzip files are not splittable, so cap the number of rows written to each.
ROWS_PER_COMPRESSED_FILE = 1_000_000

_CORRUPT_RECORD_COLUMN = "_misshapen_record"


class HeaderError(ValueError):
    """Raised when a CSV header is missing expected columns."""


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read the given columns of a CSV file or directory as strings, with missing values as null.

    Columns may be in any order, but the order must match across files in a directory. Records with
    too few fields are padded with nulls; a record with more fields than the header fails the read.

    Files of any size are read in parallel. If the source has no line breaks in quoted fields,
    disabling `multiline` makes this cheaper for very large files.
    """
    options = {**_CSV_OPTIONS, "multiLine": multiline, "enforceSchema": False}
    header = spark.read.options(**options).csv(path).schema
    missing_columns = [column for column in columns if column not in header.names]
    if missing_columns:
        raise HeaderError(f"the header of {path} lacks {', '.join(missing_columns)}")

    if multiline and has_file_larger_than(spark, path, MAX_WHOLE_FILE_BYTES):
        df, has_extra_fields = _read_in_splits(spark, path, header.names)
    else:
        schema = StructType(
            [*header, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        )
        # Disable column pruning, which stops the parser from checking field counts.
        reader = spark.read.options(**options, columnPruning=False)
        df = reader.csv(path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
        # Spark flags records with too few or too many fields as corrupt and keeps their raw text.
        has_extra_fields = F.size(split_fields(F.col(_CORRUPT_RECORD_COLUMN))) > len(
            header
        )
        has_extra_fields |= F.isnotnull(_CORRUPT_RECORD_COLUMN) & F.isnotnull(
            f"`{header.names[-1]}`"
        )
    error = F.raise_error(f"a record in {path} has more fields than the header")
    return replace_missing_with_null(
        df.filter(F.when(has_extra_fields, error).otherwise(True)).select(*columns)
    )


def _read_in_splits(
    spark: SparkSession, path: str, names: list[str]
) -> tuple[DataFrame, Column]:
    """Read CSV splits in parallel and return the DataFrame and a predicate for extra fields."""
    fields = F.transform(split_fields(F.col("record")), unquote)
    header_mismatch_error = F.raise_error(
        f"the files of {path} do not have the same header"
    )
    is_data = F.when(~F.col("is_header"), True).when(fields == F.lit(names), False)
    records = read_records(spark, path).filter(is_data.otherwise(header_mismatch_error))
    column_exprs = (F.get("_cells", i).alias(name) for i, name in enumerate(names))
    df = records.select(fields.alias("_cells")).select("_cells", *column_exprs)
    return df, F.size("_cells") > len(names)


def read_csv_verbatim(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read `write_csv` output as strings, preserving missing-value tokens."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, header=header, multiLine=True)


def write_csv(
    df: DataFrame, path: str, header: bool = True, compressed: bool = False
) -> None:
    """Write a new CSV directory: one file per partition, or row-capped gzip if `compressed`."""
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=True)
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=ROWS_PER_COMPRESSED_FILE
        )
        writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.csv(path, header=header)
