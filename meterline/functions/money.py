"""Money columns: doubles in the warehouse, ``decimal(10,2)`` in the mart.

A double becomes money by rounding its shortest decimal text half away from zero to two
decimals (1.005 -> 1.01, -0.125 -> -0.13). NaN is stored as NULL. A value whose rounded
magnitude needs more than eight integer digits (1e8, 99999999.995, infinities) cannot be
stored and is an overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SQL = "DECIMAL(10,2)"


def to_money_sql(value: str) -> str:
    """Round a double to ``decimal(10,2)``; NaN and overflow give NULL."""
    return f"CASE WHEN isnan({value}) THEN NULL ELSE try_cast({value} AS {MONEY_SQL}) END"


# Smallest magnitude that rounds (half away from zero, two decimals) to 100000000.00.
OVERFLOW_AT = "99999999.995D"


def overflows_sql(value: str) -> str:
    """True when a non-NULL, non-NaN double does not fit ``decimal(10,2)`` after rounding.

    Rounding reads the double's shortest decimal text, which is at least 99999999.995
    exactly when the double is at least the double nearest it, so a magnitude comparison
    decides overflow without building a decimal per value.
    """
    return f"({value} IS NOT NULL AND NOT isnan({value}) AND abs({value}) >= {OVERFLOW_AT})"


def money_problem_sql(value: str) -> str:
    """'nan', 'overflow' or NULL: why a double does not become a money value as it is."""
    return f"CASE WHEN isnan({value}) THEN 'nan' WHEN {overflows_sql(value)} THEN 'overflow' END"


def to_money(value: str) -> Column:
    return F.expr(to_money_sql(value))


def money_problem(value: str) -> Column:
    return F.expr(money_problem_sql(value))


def overflows(value: str) -> Column:
    return F.expr(overflows_sql(value))
