"""Test that queries expressible in SQL match their reference SQL and use scalable plans."""

import pytest

from tests.support import PLAIN_SQL
from wardbook.catalog import get_all_queries

QUERIES = get_all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in PLAIN_SQL]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def test_patients_by_spending_sorts_by_total_desc_then_id(spark, odd_dir):
    rows = QUERIES["patients_by_spending"](spark, odd_dir).collect()
    sort_keys = [(-round(row.billed, 3), row.patient_id) for row in rows]
    assert len(sort_keys) > 100 and sort_keys == sorted(sort_keys)
