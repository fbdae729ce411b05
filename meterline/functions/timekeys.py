"""Wall-clock time keys and calendar parts.

Trip times are zone-less wall-clock values (``timestamp_ntz``). The time dimension is keyed
by the seconds from 1970-01-01 00:00:00 to the value, read as UTC with no zone shift, after
truncating it down to the whole second. Every expression here is zone-free, so results do not
depend on ``spark.sql.session.timeZone``.

Helpers come in pairs: ``*_sql`` returns Spark SQL text over a column expression (for
``selectExpr``, one call builds a whole projection), the plain form wraps it as a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647
EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_second_sql(ts: str) -> str:
    """Seconds since the epoch of a wall-clock time, floored to the whole second (bigint).

    ``unix_timestamp`` of a ``timestamp_ntz`` is zone-free but truncates toward zero, so a
    fractional time before 1970 is moved down by one second.
    """
    return (
        f"CASE WHEN {ts} < {EPOCH_SQL} AND extract(SECOND FROM {ts}) - second({ts}) > 0 "
        f"THEN unix_timestamp({ts}) - 1 ELSE unix_timestamp({ts}) END"
    )


def epoch_second(ts: str) -> Column:
    return F.expr(epoch_second_sql(ts))


def in_key_range_sql(key: str) -> str:
    """True when an epoch-second key fits the 32-bit integer key column."""
    return f"({key} BETWEEN {INT_MIN} AND {INT_MAX})"


def in_key_range(key: str) -> Column:
    return F.expr(in_key_range_sql(key))


def second_start_sql(key: str) -> str:
    """The wall-clock ``timestamp_ntz`` of an epoch-second key."""
    return f"timestampadd(SECOND, {key}, {EPOCH_SQL})"


def second_start(key: str) -> Column:
    return F.expr(second_start_sql(key))


def calendar_parts_sql(ts: str) -> dict[str, str]:
    """The time dimension's parts of a wall-clock value, as int expressions.

    ``week`` is the ISO 8601 week number while ``year`` stays the calendar year, so
    2024-12-30 is week 1 of year 2024. ``trimester`` is the quarter.
    """
    return {
        "year": f"CAST(year({ts}) AS INT)",
        "month": f"CAST(month({ts}) AS INT)",
        "day": f"CAST(dayofmonth({ts}) AS INT)",
        "hour": f"CAST(hour({ts}) AS INT)",
        "minute": f"CAST(minute({ts}) AS INT)",
        "seconde": f"CAST(second({ts}) AS INT)",
        "week": f"CAST(weekofyear({ts}) AS INT)",
        "trimester": f"CAST(quarter({ts}) AS INT)",
    }


def key_date_sql(key: str) -> str:
    """The wall-clock date of an epoch-second key."""
    return f"date_from_unix_date(CAST(div({key} - pmod({key}, 86400), 86400) AS INT))"


def key_parts_sql(key: str) -> dict[str, str]:
    """Calendar parts of an epoch-second key, as int expressions, without building a timestamp.

    The key is the UTC reading of a wall-clock second, so the time of day is integer
    arithmetic on the key and the date is ``key div 86400`` days after 1970-01-01; date
    functions on that date give year, month, day, ISO week, quarter and weekday. This equals
    ``calendar_parts_sql(second_start_sql(key))`` and is much cheaper per row.
    """
    date = key_date_sql(key)
    return {
        "year": f"year({date})",
        "month": f"month({date})",
        "day": f"dayofmonth({date})",
        "hour": f"CAST(div(pmod({key}, 86400), 3600) AS INT)",
        "minute": f"CAST(div(pmod({key}, 3600), 60) AS INT)",
        "seconde": f"CAST(pmod({key}, 60) AS INT)",
        "week": f"weekofyear({date})",
        "trimester": f"quarter({date})",
        "weekday": f"CAST(weekday({date}) + 1 AS INT)",
    }


def iso_weekday_sql(ts: str) -> str:
    """Day of week of a date or time with Monday 1 and Sunday 7."""
    return f"CAST(weekday({ts}) + 1 AS INT)"


def month_start_sql(ts: str) -> str:
    """First day of the wall-clock month of a date or time."""
    return f"trunc(to_date({ts}), 'MM')"


def month_start(ts: str) -> Column:
    return F.expr(month_start_sql(ts))
