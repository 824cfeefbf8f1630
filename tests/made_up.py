"""Test data builders. All people, numbers and corrupt values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardbook.schemas import RAW_SCHEMAS, SOURCE_COLUMNS

Rows = list[dict]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Each column lists a valid default first, followed by alternative formats and edge cases.
_DATES = [
    "2024-01-01",
    "2024-1-31",
    "2024-02-29",
    "2024-3-1",
    "2025-12-31",
    "2026-01-02",
]
_BAD_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-01-01\n",
    "13/04/2024",
    "03/04/2024",
    "9 AUG 2023",
]
_TIMES = [
    "09:00:00",
    "9:00",
    "12:05 AM",
    "12:05:09 pm",
    "\xa023:59:59.999999",
    "2024-2-29 0:07",
]
_BAD_TIMES = ["24:00", "13:00 PM", "2023-02-29 10:00", "9:00.5"]
_MONEY = [
    "100",
    "100.00",
    " 1e2\t",
    ".5",
    "5.",
    "-0",
    "-40.25",
    "0.0005",
    "7654321.01",
    "1e999",
]
_PHONES = ["5550000001.0", "5550000001", "5550000002", "0", "-0.0", "555-000-0003"]
_VALUES_BY_COLUMN = {
    "appointment_id": [f"A{number}" for number in range(1, 60)],
    "bill_id": [f"B{number}" for number in range(1, 30)],
    "doctor_id": [
        *"D1 D2 D3 D4 D5 D6".split(),
        "d1",
        "D1 ",
        "Unknown",
        "D\U0001f600",
        "D\ufffd",
    ],
    "patient_id": [*(f"P{number}" for number in range(1, 40)), " P1", "p1"],
    "treatment_id": [f"T{number}" for number in range(1, 80)],
    "appointment_date": _DATES * 4 + _BAD_DATES,
    "appointment_time": _TIMES * 3 + _BAD_TIMES,
    "reason_for_visit": [
        "Checkup",
        "EMERGENCY",
        "Emergency: " + 'fell, "badly"\n' * 500,
    ],
    "status": [
        "Completed",
        " completed\t",
        "COMPLETED",
        "No-Show",
        "no-show",
        "Cancelled",
        " ",
    ],
    "bill_date": _DATES * 4 + _BAD_DATES,
    "amount": _MONEY,
    "payment_method": ["Cash", "cash ", "Insurance", " "],
    "payment_status": ["Paid", "PAID ", "Pending", "failed", "Refunded", "deleted"],
    "first_name": ["Ana", "Anna", "ANNA ", "Äna", "An\U0001d51e", " "],
    "last_name": ["Test", "Tset", "Tests", "O'Test"],
    "specialization": [
        "Cardiology",
        "OB/GYN",
        "ob/gyn\t",
        "ear-nose o'neil 3rd",
        " ",
        "Unknown",
    ],
    "phone_number": _PHONES,
    "years_experience": ["10", "-1", "2009", "12 yrs"],
    "hospital_branch": ["North", "\xa0North ", "All", "Unknown", " "],
    "email": ["a@example.invalid", " A@EXAMPLE.INVALID", "b@example.invalid", " "],
    "gender": ["F", "f ", "M", "m", "Male", "unknown", " "],
    "date_of_birth": [
        *[
            "1980-01-01",
            "1980-1-1",
            "1905-12-14",
            "1905-12-13",
            "2026-01-19",
            "2026-01-20",
        ],
        *["0001-01-01", "9999-12-31", "1.2.1980"],
    ],
    "contact_number": _PHONES,
    "address": [
        "1 Test Row",
        'Flat 2\n"The Mill", B\\3\\',
        "two\r\nlines\r",
        "#1",
        ",",
        '"',
    ],
    "registration_date": _DATES + _BAD_DATES,
    "insurance_provider": ["Test Mutual", "Test, Ltd", "Unknown"],
    "insurance_number": ["INS1", "ins1", "INS2", "INS3", "\t"],
    "treatment_type": ["MRI", " mri", "Dialysis", "unknown", " "],
    "description": ["Routine course", "Routine course: " + 'x,"y"\\\n' * 6000],
    "cost": _MONEY,
    "treatment_date": _DATES * 2 + _BAD_DATES,
}
_COMMON_DIRTY_VALUES = [None, "", "NA", "null", "#N/A N/A", " NA", "ERROR"]

HEADER = ",".join(SOURCE_COLUMNS["patients"])
EDGE_CASE_FILES = [
    "",
    "\ufeff",
    " \n\r\n  ",
    HEADER,
    f'\ufeff\n  \r\n{HEADER}\r\n\r\nP1,Ana\r\n   \r\n,,,,,,,,,,\r\n\t\r\n""\r\n" "',
    f'{HEADER}\nP1,"NA", NA,"",a\\,"say ""hi""","one\n\ntwo\r\nthree, four",2026-1-2,,,"z"\n',
    f"{HEADER}\n{',' * 11}\n{HEADER}\nP2,\ufeffx\n",
    ",".join(f'"{name}"' for name in reversed(SOURCE_COLUMNS["patients"]))
    + "\nmail,INS9",
    f"{HEADER},extra\nP3",
    f" {HEADER}\nP4",
    f"{HEADER.upper()}\nP5",
    f"{HEADER.replace('email', 'gender')}\nP6",
    f'{HEADER}\nP7,,,,,,"' + 'long ""note"",\n' * 30_000 + '"\n',
]


def row(table: str, **cells: str | None) -> dict:
    """Build a raw row from valid defaults, overridden by `cells`."""
    return {
        column: _VALUES_BY_COLUMN[column][0] for column in SOURCE_COLUMNS[table]
    } | cells


def update(
    update_id: int,
    hour: float,
    delay: float = 0,
    is_deleted: bool = False,
    **cells: str | None,
) -> dict:
    """Build a billing CDC event made `hour` hours after 2026-01-01 and received `delay` hours later."""
    changed_at = datetime(2026, 1, 1) + timedelta(hours=hour)
    return row("billing", **cells) | {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
        "is_deleted": is_deleted,
    }


def make_feed_rows(table: str, *rows: tuple) -> Rows:
    """Build rows for a typed feed from tuples of values in schema order."""
    columns = [field.split()[0] for field in RAW_SCHEMAS[table].split(", ")]
    return [dict(zip(columns, values, strict=True)) for values in rows]


def make_bed_reading(
    reading_id: int, ward: int, day: int, beds: int | None, occupied: int
) -> dict:
    """Build a ward's `bed_census` row, dated `day` days after 2024-01-01."""
    census_date = date(2024, 1, 1) + timedelta(day)
    return make_feed_rows(
        "bed_census", (reading_id, ward, "North", census_date, beds, occupied)
    )[0]


def make_patient_file_rows(contents: list[str]) -> Rows:
    """Build `patient_files` rows that all share the same file name."""
    return [
        {
            "file_id": -i,
            "file_name": "a.csv",
            "received_at": datetime(2026, 1, 1),
            "content": text,
        }
        for i, text in enumerate(contents, start=1)
    ]


def _make_edge_case_rows(table: str, count: int, rng: random.Random) -> Rows:
    rows = []
    for _ in range(count):
        dirty_rate = rng.choice([0.03, 0.03, 0.03, 0.2, 0.9])
        pools = {
            column: (
                _COMMON_DIRTY_VALUES
                if rng.random() < dirty_rate
                else _VALUES_BY_COLUMN[column]
            )
            for column in SOURCE_COLUMNS[table]
        }
        rows += [{c: rng.choice(pool) for c, pool in pools.items()}] * rng.choice(
            [1, 1, 1, 2]
        )
    return [*rows, dict.fromkeys(SOURCE_COLUMNS[table])]


def make_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate the source extracts and three feeds by sampling the edge cases above."""
    rng = random.Random(seed)
    sizes = {
        "appointments": 90,
        "billing": 150,
        "doctors": 12,
        "patients": 70,
        "treatments": 70,
    }
    tables = {
        table: _make_edge_case_rows(table, count, rng) for table, count in sizes.items()
    }
    tables["billing"].append(row("billing", patient_id="never booked"))
    tables["patients"].append(row("patients", patient_id="never booked"))
    tables["doctors"].append(
        row("doctors", doctor_id=None, specialization="Only Without Id")
    )
    hours = [0, 0, 0.5, 1, 30, 31]
    delays = [0, 24, 24.001, 900]
    changes = [
        update(-i, rng.choice(hours), rng.choice(delays), i % 6 == 0, **bill)
        for i, bill in enumerate(_make_edge_case_rows("billing", 150, rng), start=1)
    ]
    tables["billing_updates"] = changes + rng.sample(changes, 30)
    tables["patient_files"] = make_patient_file_rows(EDGE_CASE_FILES)
    counts = [
        (20, 17),
        (20, 18),
        (20, 25),
        (20, 19),
        (0, 5),
        (20, -1),
        (None, 3),
        (2**31 - 1,) * 2,
    ]
    tables["bed_census"] = 2 * [
        make_bed_reading(-i, -(i % 3), rng.randrange(50), *rng.choice(counts))
        for i in range(1, 400)
    ]
    return dict.fromkeys(RAW_SCHEMAS, []) | tables


def make_tables_without_valid_values() -> dict[str, Rows]:
    """Build minimal extracts with no valid values in the columns imputed by median or mode."""
    return {
        "appointments": [row("appointments")],
        "billing": [row("billing", amount="ERROR"), row("billing", amount=None)],
        "doctors": [row("doctors", phone_number="ERROR", years_experience=None)],
        "patients": [
            row(
                "patients", date_of_birth="?", contact_number="?", registration_date="?"
            )
        ],
        "treatments": [row("treatments", cost="ERROR", treatment_date=None)],
    }


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write rows of a raw table as one Parquet file."""
    fields = (field.split() for field in RAW_SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all raw tables to `folder` and return its path. Omitted tables are written empty."""
    for name in RAW_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(data_dir: str) -> dict[str, Rows]:
    """Read the rows of every raw table in `data_dir`, keyed by table name."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in RAW_SCHEMAS
    }
