"""Tests for CSV file round trips and for parsing raw text consistently with Python's csv module."""

import csv
import io
import random
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests import made_up
from tests.support import assert_rows_equal, settings_applied
from wardbook.functions.missing import MISSING_TOKENS
from wardbook.jobs.queries import csv_scan
from wardbook.quality.queries import csv_file_audit
from wardbook.schemas import SOURCE_COLUMNS
from wardbook.sources import csv_files, csv_text
from wardbook.sources.csv_files import HeaderError, read_csv, write_csv
from wardbook.sources.warehouse import ParquetWarehouse

COLUMNS = SOURCE_COLUMNS["patients"]

edge_case_text = st.text(' ,"\\\n\r\t#NA\xa0é\N{GRINNING FACE}', max_size=6)
edge_case_rows = st.lists(
    st.tuples(st.none() | edge_case_text, edge_case_text), min_size=30
)


def without_tokens(cells):
    return tuple(None if cell in MISSING_TOKENS else cell for cell in cells)


@given(rows=edge_case_rows)
@example(rows=[(None, None), ("", ""), ("x" * 100_000, " NA"), ('\0"', "\0\n")])
@example(rows=[])
def test_round_trip_preserves_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    write_csv(spark.createDataFrame(rows, "a string, b string"), path)
    assert_rows_equal(read_csv(spark, path, ["a", "b"]), map(without_tokens, rows))


def test_compressed_write_limits_rows_per_file_and_preserves_text(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_COMPRESSED_FILE", 4)
    rows = [(str(n), ' "x",\né') for n in range(10)]
    output_dir = tmp_path / "table"
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    write_csv(df, str(output_dir), compressed=True)
    assert len(list(output_dir.glob("part-*.csv.gz"))) == 3
    assert_rows_equal(read_csv(spark, str(output_dir), ["a", "b"]), rows)


@pytest.fixture
def in_splits(spark, monkeypatch):
    """Treat every file as large so that it is read in small input splits."""
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 0)
    settings = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings_applied(spark, settings):
        yield


@pytest.fixture(params=["whole files", "single lines", "in splits"])
def multiline(request):
    if request.param == "in splits":
        request.getfixturevalue("in_splits")
    return request.param != "single lines"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_quoted_newlines_across_input_splits(
    spark, tmp_path, in_splits, line_end
):
    rng = random.Random(0)
    cells = (
        "".join(rng.choices('ab,"\n\n\r é', k=rng.randint(0, 9))) for _ in range(400)
    )
    rows = [*zip(cells, cells, strict=True), ("spans\n\nmany splits\n" * 60, "x")]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("a", "b"), *rows[:99], (), *rows[99:]]
    )
    # The unmatched quote is intentionally malformed synthetic input.
    path = tmp_path / "table.csv"
    path.write_bytes(f'{buffer.getvalue()}6" nail,1{line_end}last,2'.encode())
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
    expected = [*map(without_tokens, rows), ('6" nail', "1"), ("last", "2")]
    assert_rows_equal(read_csv(spark, str(path), ["a", "b"]), expected)


def test_rejects_extra_fields_even_if_last_column_is_empty(spark, tmp_path, multiline):
    # Synthetic patient record with an unquoted comma in the address.
    (tmp_path / "long.csv").write_text(
        "id,address,ins,email\nP1,12 Test St, Leeds,,a@b.invalid\n"
    )
    with pytest.raises(PySparkException, match="more fields than the header"):
        read_csv(
            spark, str(tmp_path / "long.csv"), ["id", "email"], multiline
        ).collect()


def test_resolves_columns_by_name(spark, tmp_path, multiline):
    path = tmp_path / "table.csv"
    path.write_bytes(
        'b,extra,a\r\n"x ""q"" y",1,NA\r\n NA,2,C:\\\r\n'.encode("utf-8-sig")
    )
    df = read_csv(spark, str(path), ["a", "b"], multiline)
    assert_rows_equal(df, [(None, 'x "q" y'), ("C:\\", " NA")])


def test_rejects_header_with_missing_column(spark, tmp_path):
    (tmp_path / "table.csv").write_text("a,c\n1,2\n")
    with pytest.raises(HeaderError, match="lacks b"):
        read_csv(spark, str(tmp_path / "table.csv"), ["a", "b"])


def test_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path, multiline):
    (tmp_path / "short.csv").write_text("a,b\n1\n2,3\n")
    (tmp_path / "long.csv").write_text("a,b\n1,unquoted, comma\n")
    padded_df = read_csv(spark, str(tmp_path / "short.csv"), ["a", "b"], multiline)
    assert_rows_equal(padded_df, [("1", None), ("2", "3")])
    assert padded_df.count() == 2
    with pytest.raises(PySparkException, match="more fields than the header"):
        read_csv(spark, str(tmp_path / "long.csv"), ["a", "b"], multiline).collect()


def parse_with_python(content):
    """Parse CSV content into a header and records, skipping blank lines outside quoted fields."""
    text = content.removeprefix("\N{BYTE ORDER MARK}")
    lines = io.StringIO(text, newline="").readlines()
    csv.field_size_limit(len(text) + 1)
    reader = csv.reader(lines)
    records = [record for record in reader if lines[reader.line_num - 1].strip(" \r\n")]
    return (records[0], records[1:]) if records else (None, [])


def test_scan_and_audit_match_python_csv(spark, odd_dir):
    rows, audits, rejects = [], [], Counter()
    for file in made_up.read_tables(odd_dir)["patient_files"]:
        header, records = parse_with_python(file["content"])
        file_key = (file["file_id"], file["file_name"])
        if header is None or sorted(header) != sorted(COLUMNS):
            status = "bad_header" if header else "empty"
            audits.append((*file_key, status, None, None, None))
            rejects[file["file_id"], status] = len(records) + 1
            continue
        short_count = sum(len(record) < len(COLUMNS) for record in records)
        long_count = sum(len(record) > len(COLUMNS) for record in records)
        audits.append((*file_key, "accepted", len(records), short_count, long_count))
        rejects[file["file_id"], "too_many_fields"] = long_count
        for record in records:
            if len(record) <= len(COLUMNS):
                cells = dict(zip(header, record, strict=False))
                rows.append((file["file_id"], *without_tokens(map(cells.get, COLUMNS))))

    quarantine = ParquetWarehouse.scratch(spark)
    assert_rows_equal(csv_scan(spark, odd_dir, quarantine), rows)
    assert_rows_equal(csv_file_audit(spark, odd_dir), audits)
    assert_rows_equal(
        quarantine.read("rejected_records").select("file_id", "reason"),
        rejects.elements(),
    )


def scan_text(spark, content):
    files_df = spark.createDataFrame([(1, content)], "file_id bigint, content string")
    return csv_text.parse_accepted_rows(
        csv_text.split_records(files_df, "ab"), "ab"
    ).drop("file_id")


@given(
    edge_case_rows, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), st.booleans()
)
def test_parses_python_csv_writer_output(spark, rows, quoting, crlf):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator="\r\n" if crlf else "\n"
    )
    writer.writerows([("a", "b"), *rows])
    assert_rows_equal(scan_text(spark, buffer.getvalue()), map(without_tokens, rows))


def test_unmatched_quotes_do_not_affect_subsequent_records(spark):
    # Synthetic input with intentionally malformed quoting.
    parsed_df = scan_text(spark, 'a,b\n6" nail,1\nnext,2\n"open,3\nlast,4')
    assert_rows_equal(
        parsed_df, [('6" nail', "1"), ("next", "2"), ('"open', "3"), ("last", "4")]
    )
