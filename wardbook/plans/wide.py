"""The wide analysis table behind the standard reports, and aggregates that avoid building it.

The table joins a bill to *every* appointment of its patient, not just the one it was raised for,
and duplicate ids add further fan-out. Sums over it therefore overstate revenue. The standard
reports are defined that way; `wardbook.plans.facts` joins bills without double counting.

The table grows quadratically with a patient's history. Only `analysis_table` builds it in full;
the other functions track how many times a row would appear in it as `copies`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.dates import month_of, plausible_age
from wardbook.operators.frames import union_all
from wardbook.operators.joins import (
    count_rows_per_key,
    pad_unmatched,
    salted_left_join,
    salted_lookup,
    tiled_join,
    salted_cross_join,
    materialize_for_broadcast,
)
from wardbook.parallel import run_in_parallel
from wardbook.schemas import SOURCE_COLUMNS, Dataset, get_id_column
from wardbook.sources.storage import materialize

VISIT_COLUMNS = (
    "appointment_id",
    "doctor_id",
    "appointment_date",
    "status",
    "reason_for_visit",
)
DOCTOR_COLUMNS = ("doctor_first_name", "doctor_last_name", "specialization")
PATIENT_COLUMNS = ("patient_first_name", "patient_last_name", "date_of_birth", "gender")
TREATMENT_COLUMNS = ("treatment_date", "treatment_type")


def _with_prefixed_names(df: DataFrame, prefix: str) -> DataFrame:
    name_columns = ("first_name", "last_name")
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in name_columns})


def select_doctor_details(doctors: DataFrame) -> DataFrame:
    """Select the wide table's doctor columns, prefixing names to avoid clashing with patients'."""
    return _with_prefixed_names(doctors, "doctor").select("doctor_id", *DOCTOR_COLUMNS)


def with_doctors(visits: DataFrame, tables: Dataset) -> DataFrame:
    """Add doctor name and specialization. A null doctor_id matches every doctor with a null id."""
    details = select_doctor_details(tables.doctors)
    like = tables.stored.appointments
    return salted_left_join(visits, details, "doctor_id", like, match_nulls=True)


def with_patients(
    bills: DataFrame, tables: Dataset, like: DataFrame | None = None
) -> DataFrame:
    """Add patient name, birth date and gender, producing one row per matching patient record.

    Skewed patient ids are detected from `like`, which defaults to the stored billing table.
    """
    like = tables.stored.billing if like is None else like
    details = _with_prefixed_names(tables.patients, "patient")
    details = details.select("patient_id", *PATIENT_COLUMNS)
    return salted_left_join(bills, details, "patient_id", like)


def with_treatments(bills: DataFrame, tables: Dataset) -> DataFrame:
    """Add treatment date and type, producing one row per matching treatment record."""
    details = tables.treatments.select("treatment_id", *TREATMENT_COLUMNS)
    return salted_left_join(bills, details, "treatment_id", like=tables.stored.billing)


def _count_rows_per_patient(tables: Dataset) -> DataFrame:
    """Count each patient's bills as `left_rows` and appointments as `right_rows`."""
    return count_rows_per_key(tables.billing, tables.appointments, "patient_id")


def _pad_visits(tables: Dataset, key_counts: DataFrame) -> DataFrame:
    """Return the appointments, plus a null-filled visit for each billed patient who has none."""
    return pad_unmatched(
        tables.appointments.select("patient_id", *VISIT_COLUMNS), key_counts
    )


def bills_with_appointments(tables: Dataset) -> DataFrame:
    """Left join each bill to every appointment of its patient."""
    key_counts = _count_rows_per_patient(tables)
    return tiled_join(
        tables.billing, _pad_visits(tables, key_counts), "patient_id", key_counts
    )


def analysis_table(tables: Dataset, as_of: date) -> DataFrame:
    """Build the full wide table.

    Bills and visits are enriched and materialized first, since duplicate ids fan out both. The
    tiles of the final join are sized from those rows, and its output is never shuffled.
    """
    derived = {
        "month": month_of("bill_date"),
        "age": plausible_age("date_of_birth", as_of),
    }
    bills, visits = run_in_parallel(
        tables.spark,
        lambda: materialize(_detailed_bills(tables).withColumns(derived)),
        lambda: materialize(
            with_doctors(_pad_visits(tables, _count_rows_per_patient(tables)), tables)
        ),
    )
    return tiled_join(bills, visits, "patient_id").select(
        *SOURCE_COLUMNS["billing"],
        *VISIT_COLUMNS,
        *DOCTOR_COLUMNS,
        *PATIENT_COLUMNS,
        *TREATMENT_COLUMNS,
        "month",
        "age",
    )


def _detailed_bills(tables: Dataset) -> DataFrame:
    """Enrich bills with treatment and patient details.

    Duplicate treatment ids can make a patient a hot key, so skew is detected from the joined ids.
    """
    billing_keys = tables.stored.billing.select("patient_id", "treatment_id")
    treatment_ids = tables.treatments.select("treatment_id")
    joined_ids = salted_left_join(
        billing_keys, treatment_ids, "treatment_id", like=billing_keys
    )
    return with_patients(
        with_treatments(tables.billing, tables), tables, like=joined_ids
    )


def billed_visits(tables: Dataset) -> DataFrame:
    """Return the visits and doctors in the wide table, without the per-bill fan-out."""
    billed = (
        _count_rows_per_patient(tables)
        .filter("left_rows > 0")
        .select("patient_id", "right_rows")
    )
    like = tables.stored.appointments
    matched_visits = salted_lookup(
        tables.appointments, billed, "patient_id", "inner", like=like
    )
    return with_doctors(
        union_all([matched_visits, billed.filter("right_rows = 0")]), tables
    )


def _count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Count rows per duplicate key. These keys fan out a left join and are usually few."""
    return df.groupBy(key).agg(F.expr("count(*) AS repeats")).filter("repeats > 1")


def _with_copies(tables: Dataset, name: str, lookup_name: str) -> DataFrame:
    """Add `copies`, each row's fan-out when left joined to table `lookup_name` on its id."""
    key = get_id_column(lookup_name)
    duplicates = materialize_for_broadcast(
        _count_duplicate_keys(tables.table(lookup_name), key)
    )
    df = salted_lookup(
        tables.table(name), duplicates, key, like=tables.stored.table(name)
    )
    return df.withColumn("copies", F.expr("coalesce(repeats, 1)")).drop("repeats")


def doctor_amounts(tables: Dataset) -> DataFrame:
    """Return each doctor record in the wide table with its total `amount` in that table."""
    bills = _with_copies(tables, "billing", "treatments")
    inputs = [
        bills.selectExpr("patient_id", "amount * copies AS amount"),
        tables.patients.selectExpr("patient_id", "true AS is_registered"),
    ]
    patient_totals = (
        union_all(inputs)
        .groupBy("patient_id")
        .agg(F.expr("sum(amount) * greatest(count(is_registered), 1) AS amount"))
        .filter("amount IS NOT NULL")
    )
    # Pre-aggregate to reduce a catch-all patient id to one row per doctor. A billed patient without
    # appointments gets a null doctor_id from the join, as in the wide table.
    visit_counts = tables.appointments.groupBy("patient_id", "doctor_id").count()
    doctor_totals = (
        salted_left_join(
            patient_totals, visit_counts, "patient_id", like=tables.stored.patients
        )
        .groupBy("doctor_id")
        .agg(F.expr("sum(amount * coalesce(count, 1)) AS amount"))
    )
    doctors = select_doctor_details(tables.doctors)
    like = tables.stored.doctors
    return salted_lookup(
        doctors, doctor_totals, "doctor_id", "inner", match_nulls=True, like=like
    )


def monthly_totals(tables: Dataset) -> DataFrame:
    """Compare the actual `num_bills` and `billed` with the wide table's totals per bill `month`.

    `joined_rows` is the wide table's row count, `reported` is its total amount, and `max_copies`
    is the largest fan-out of any one bill.
    """
    visits = _with_copies(tables, "appointments", "doctors").select(
        "patient_id", "copies"
    )
    per_patient = (
        union_all(
            [visits, tables.patients.selectExpr("patient_id", "1L AS register_rows")]
        )
        .groupBy("patient_id")
        .agg(
            F.expr("sum(copies) AS visit_rows"),
            F.expr("sum(register_rows) AS register_rows"),
        )
    )
    # A bill without appointments has a null doctor_id, so it matches every doctor with a null id.
    null_id_fan_out = tables.doctors.selectExpr(
        "greatest(count_if(doctor_id IS NULL), 1)"
    ).scalar()
    fan_out = F.coalesce("visit_rows", null_id_fan_out) * F.expr(
        "coalesce(register_rows, 1)"
    )

    # Pre-aggregate by patient and month to reduce a catch-all patient id to one row per month.
    patient_months = (
        _with_copies(tables, "billing", "treatments")
        .groupBy("patient_id", F.expr("trunc(bill_date, 'MM') AS first_day"))
        .agg(
            F.expr("count(*) AS num_bills"),
            F.expr("sum(amount) AS billed"),
            F.expr("sum(copies) AS joined_rows"),
            F.expr("sum(amount * copies) AS reported"),
            F.expr("max(copies) AS max_copies"),
        )
    )
    monthly = (
        patient_months.join(per_patient, "patient_id", "left")
        .withColumn("fan_out", fan_out)
        .groupBy("first_day")
        .agg(
            F.expr("sum(num_bills) AS num_bills"),
            F.expr("sum(billed) AS billed"),
            F.expr("sum(joined_rows * fan_out) AS joined_rows"),
            F.expr("sum(reported * fan_out) AS reported"),
            F.expr("max(max_copies * fan_out) AS max_copies"),
        )
    )
    return monthly.select(month_of("first_day").alias("month"), "*").drop("first_day")


def age_amount_points(tables: Dataset, as_of: date) -> DataFrame:
    """Return the wide table's non-null `specialization`, `age` and `amount`, with `copies`."""
    bills = _with_copies(tables, "billing", "treatments")
    profiles = _patient_fan_out(tables, as_of)
    points = salted_lookup(
        bills, profiles, "patient_id", "inner", like=tables.stored.billing
    )
    return points.selectExpr(
        "specialization", "age", "amount", "copies * fan_out AS copies"
    )


def _patient_fan_out(tables: Dataset, as_of: date) -> DataFrame:
    """Count the rows each bill joins to as `fan_out`, per patient, age and specialization."""
    ages = (
        tables.patients.withColumn("age", plausible_age("date_of_birth", as_of))
        .groupBy("patient_id", "age")
        .agg(F.expr("count(age) AS register_rows"))
        .filter("register_rows > 0")
    )
    visits_agg = F.expr("struct(specialization, count(*) AS visit_rows) AS visits")
    enriched_visits = with_doctors(tables.appointments, tables)
    visit_counts = enriched_visits.groupBy("patient_id", "specialization").agg(
        visits_agg
    )
    # Patients without appointments match the doctors with a null id: one row per specialization.
    null_id_counts = (
        tables.doctors.filter("doctor_id IS NULL")
        .groupBy("specialization")
        .agg(visits_agg)
    )
    fallback_counts = null_id_counts.selectExpr("visits AS stand_in")
    profiles = ages.join(visit_counts.drop("specialization"), "patient_id", "left")
    return (
        salted_cross_join(profiles, fallback_counts, wanted=F.isnull("visits"))
        .selectExpr(*ages.columns, "inline(array(coalesce(visits, stand_in)))")
        .filter("specialization IS NOT NULL")
        .selectExpr(
            "patient_id",
            "age",
            "specialization",
            "visit_rows * register_rows AS fan_out",
        )
    )
