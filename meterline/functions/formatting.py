"""Text forms of the dashboard's figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals_half_up(value: Column) -> Column:
    """A decimal rounded half away from zero and written with exactly two decimals ('12.30')."""
    return F.round(value, 2).cast("decimal(38,2)").cast("string")


def whole_dollars(value: Column) -> Column:
    """Revenue as whole dollars, ties to even, comma-grouped, then '$' ('4,755,436$')."""
    return F.concat(F.format_number(value, 0), F.lit("$"))


def percent_text(rate: Column) -> Column:
    """A double rate with two decimals from its exact binary value, ties to even, then '%'."""
    return F.concat(F.call_function("format_number", rate, F.lit("0.00")), F.lit("%"))
