"""Names and schemas of the hospital tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# As-of date for ages and days open in the built-in queries: the day after the year-end extract.
REPORTING_DATE = date(2026, 1, 1)

# Columns of the five extracts, in file order. The first is the table's ID column.
SOURCE_COLUMNS = {
    "appointments": (
        "appointment_id",
        "patient_id",
        "doctor_id",
        "appointment_date",
        "appointment_time",
        "reason_for_visit",
        "status",
    ),
    "billing": (
        "bill_id",
        "patient_id",
        "treatment_id",
        "bill_date",
        "amount",
        "payment_method",
        "payment_status",
    ),
    "doctors": (
        "doctor_id",
        "first_name",
        "last_name",
        "specialization",
        "phone_number",
        "years_experience",
        "hospital_branch",
        "email",
    ),
    "patients": (
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "date_of_birth",
        "contact_number",
        "address",
        "registration_date",
        "insurance_provider",
        "insurance_number",
        "email",
    ),
    "treatments": (
        "treatment_id",
        "appointment_id",
        "treatment_type",
        "description",
        "cost",
        "treatment_date",
    ),
}

# Maps each extract to its warehouse table name.
WAREHOUSE_TABLE_NAMES = {
    "appointments": "appointments",
    "billing": "bills",
    "doctors": "doctors",
    "patients": "patients",
    "treatments": "treatments",
}


def _build_string_schema(table_name: str) -> str:
    return ", ".join(f"{column} string" for column in SOURCE_COLUMNS[table_name])


# Extract columns are all strings. Feeds from other systems have typed columns.
RAW_SCHEMAS = {
    **{table_name: _build_string_schema(table_name) for table_name in SOURCE_COLUMNS},
    "billing_updates": (
        "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        f"is_deleted boolean, {_build_string_schema('billing')}"
    ),
    "patient_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    "visit_times": (
        "visit_id bigint, appointment_id string, hospital_branch string, "
        "checked_in_at timestamp_ntz, seen_at timestamp_ntz"
    ),
    "patient_ratings": (
        "rating_id bigint, appointment_id string, hospital_branch string, "
        "rated_at timestamp_ntz, score int"
    ),
    "bed_census": (
        "reading_id bigint, ward_id bigint, hospital_branch string, census_date date, "
        "beds int, occupied int"
    ),
    "admissions": (
        "admission_id bigint, patient_id string, hospital_branch string, "
        "admitted_at timestamp_ntz, discharged_at timestamp_ntz"
    ),
    "refresh_metrics": (
        "entry_id bigint, run_date date, clinic_id bigint, metric string, logged_value double"
    ),
}


def get_id_column(table_name: str) -> str:
    """Return the name of an extract's ID column. IDs may be missing or duplicated."""
    return SOURCE_COLUMNS[table_name][0]


@dataclass(frozen=True)
class Dataset:
    """The five hospital tables. Unmaterialized cleaned datasets reference their source in `raw`."""

    appointments: DataFrame
    billing: DataFrame
    doctors: DataFrame
    patients: DataFrame
    treatments: DataFrame
    raw: Dataset | None = None

    @classmethod
    def build(cls, table_factory: Callable[[str], DataFrame]) -> Dataset:
        """Build a dataset by calling `table_factory` with each source table name."""
        return cls(**{name: table_factory(name) for name in SOURCE_COLUMNS})

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.appointments.sparkSession

    @property
    def stored(self) -> Dataset:
        """The tables as stored on disk, for sampling IDs without running the cleaning steps."""
        return self.raw or self

    def table(self, name: str) -> DataFrame:
        """Return the table with the given source name."""
        return getattr(self, name)

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over (source name, DataFrame) pairs."""
        return ((name, self.table(name)) for name in SOURCE_COLUMNS)
