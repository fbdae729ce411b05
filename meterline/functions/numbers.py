"""Numeric coercion: text or mixed values to numbers, bad values to NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_number(value: str) -> Column:
    """The value as a double; text that is not a number becomes NULL instead of failing."""
    return F.col(value).try_cast("double")
