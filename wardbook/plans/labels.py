"""Default labels used in cleaning, and the values of the status columns.

Statuses are entered manually, so they are trimmed and compared case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column

from wardbook.functions.text import strip_lower

# Placeholders for missing values.
UNKNOWN = "Unknown"
NOT_PROVIDED = "Not Provided"
NOT_SPECIFIED = "Not Specified"

# Label for the rolled-up columns of a subtotal row.
ALL = "All"

# Gender codes shown in reports, with their display labels.
GENDER_CAPTIONS = {"M": "Male", "F": "Female"}

COMPLETED = "completed"
NO_SHOW = "no-show"
CANCELLED = "cancelled"
PAID = "paid"
PENDING = "pending"
FAILED = "failed"


def status_is(*statuses: str) -> Column:
    """Return a predicate that matches appointments with any of the given statuses."""
    return strip_lower("status").isin(*statuses)


def payment_is(*statuses: str) -> Column:
    """Return a predicate that matches bills with any of the given payment statuses."""
    return strip_lower("payment_status").isin(*statuses)
