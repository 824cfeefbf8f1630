"""Identity resolution for people registered under multiple patient ids.

Both matching methods use raw data: imputed birth dates or phone numbers would cause false matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.missing import is_present, or_null, replace_missing_with_null
from wardbook.functions.parsing import parse_date, parse_number
from wardbook.functions.text import strip_lower
from wardbook.operators.frames import filter_not_null, union_all
from wardbook.operators.graphs import connected_components
from wardbook.operators.joins import salted_lookup, tiled_join
from wardbook.operators.similarity import find_single_edit_pairs
from wardbook.sources.storage import materialize

_BLOCKING_KEYS = ["born", "varies", "other_name"]
_REGISTRATION_ORDER_COLUMNS = ("registration_date", "patient_id")


def find_match_candidates(raw_patients: DataFrame) -> DataFrame:
    """Return all id pairs with the same birth date and full names within edit distance 1.

    A single edit leaves either the first or last name unchanged. Each row is therefore assigned to
    two blocks, keyed by birth date and one name, and only the other name is compared in a block.
    Matching runs on distinct spellings without an all-pairs comparison, so it tolerates skew from
    a default birth date.
    """
    normalized = raw_patients.select(
        or_null("patient_id").alias("patient_id"),
        parse_date("date_of_birth").alias("born"),
        strip_lower(or_null("first_name")).alias("given"),
        strip_lower(or_null("last_name")).alias("family"),
    )
    blocked = filter_not_null(normalized, normalized.columns).selectExpr(
        "patient_id",
        "born",
        "stack(2, 'given', family, given, 'family', given, family) AS (varies, other_name, text)",
    )
    # Drop singleton blocks, which hold most rows and cannot produce a match.
    shared_blocks = (
        blocked.groupBy(_BLOCKING_KEYS)
        .count()
        .filter("count > 1")
        .select(_BLOCKING_KEYS)
    )
    blocked = materialize(
        salted_lookup(blocked, shared_blocks, _BLOCKING_KEYS, "semi").distinct()
    )

    spellings = blocked.drop("patient_id").distinct()
    exact_pairs = spellings.filter("varies = 'given'").selectExpr(
        *_BLOCKING_KEYS, "text AS text_a", "text AS text_b", "0 AS distance"
    )
    fuzzy_pairs = find_single_edit_pairs(spellings, _BLOCKING_KEYS).withColumn(
        "distance", F.lit(1)
    )

    def rename_for_join(side: str) -> DataFrame:
        return blocked.withColumnsRenamed({"text": f"text_{side}", "patient_id": side})

    left_matches = salted_lookup(
        rename_for_join("a"),
        union_all([exact_pairs, fuzzy_pairs]),
        [*_BLOCKING_KEYS, "text_a"],
        "inner",
    )
    return (
        tiled_join(
            materialize(left_matches), rename_for_join("b"), [*_BLOCKING_KEYS, "text_b"]
        )
        .filter("a != b")
        .groupBy(
            F.expr("least(a, b) AS patient_id_a"),
            F.expr("greatest(a, b) AS patient_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def build_identity_clusters(raw_patients: DataFrame) -> DataFrame:
    """Map each patient id to the `person_id` and `cluster_size` of its identity cluster.

    Ids are linked if they share a birth date and an email, insurance number or phone number.
    Each id is linked only to the smallest id with the same match key, which yields the same
    connected components as linking every pair.
    """
    patients = raw_patients.filter(is_present("patient_id"))
    contacts = patients.select(
        "patient_id",
        parse_date("date_of_birth").alias("born"),
        strip_lower(or_null("email")).alias("email"),
        strip_lower(or_null("insurance_number")).alias("policy"),
        # Adding 0.0 normalizes negative zero before the cast to string.
        (parse_number("contact_number") + 0.0).cast("string").alias("phone"),
    )
    match_keys = ["born", "kind", "value"]
    identifiers = contacts.unpivot(
        ["patient_id", "born"], None, "kind", "value"
    ).filter("born IS NOT NULL AND value != ''")
    identifier_stats = identifiers.groupBy(match_keys).agg(
        F.min("patient_id").alias("first_id"), F.count("*").alias("count")
    )
    # Few identifiers are shared, but placeholder values can heavily skew the join.
    shared_identifiers = materialize(identifier_stats.filter("count > 1"))
    edges = salted_lookup(identifiers, shared_identifiers, match_keys, "inner")

    components = connected_components(edges.select("patient_id", "first_id"))
    members = components.toDF("patient_id", "person_id")
    cluster_sizes = members.groupBy("person_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    roots = cluster_sizes.withColumn("patient_id", F.col("person_id"))
    clusters = union_all([salted_lookup(members, cluster_sizes, "person_id"), roots])
    patient_ids = patients.select("patient_id").distinct()
    return patient_ids.join(clusters, "patient_id", "left").selectExpr(
        "patient_id",
        "coalesce(person_id, patient_id) AS person_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def build_master_records(raw_patients: DataFrame) -> DataFrame:
    """Merge registrations into one master record per person from `build_identity_clusters`.

    Each attribute takes its latest non-null value, so an incomplete re-registration does not
    erase earlier data. Ties are broken by highest patient id, then highest value.
    """
    attribute_cols = [
        name for name in raw_patients.columns if name not in _REGISTRATION_ORDER_COLUMNS
    ]
    registrations = replace_missing_with_null(raw_patients).withColumn(
        "registration_date", parse_date("registration_date")
    )
    order_by = ", ".join(_REGISTRATION_ORDER_COLUMNS)
    latest_value_exprs = (
        F.expr(
            f"max_by({name}, ({order_by}, {name})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in attribute_cols
    )
    return (
        salted_lookup(
            registrations, build_identity_clusters(raw_patients), "patient_id", "inner"
        )
        .groupBy("person_id")
        .agg(
            F.max("cluster_size").alias("num_ids"),
            F.min("registration_date").alias("first_registered"),
            *latest_value_exprs,
        )
    )
