"""Object keys and trip file names.

Trip files are named ``yellow_tripdata_YYYY-MM...parquet``; the YYYY-MM is the file's month
(``source_month``), which may differ from the pickup month of some of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def base_name(key: Column) -> Column:
    """The last path segment of an object key."""
    return F.regexp_extract(key, r"([^/]*)$", 1)


def is_parquet_name(name: Column) -> Column:
    """True when a file name ends in '.parquet' in any letter case."""
    return F.lower(name).endswith(F.lit(".parquet"))


TRIP_FILE_PREFIX = "yellow_tripdata_"


def month_of_file_sql(name: str) -> str:
    """First day of the month named after 'yellow_tripdata_' in a file name, else NULL.

    It runs once per warehouse row, so it uses plain string functions and a cast instead of a
    regular expression or a date format: the seven characters after the prefix must be four
    digits, a hyphen and two digits.
    """
    at = f"instr({name}, '{TRIP_FILE_PREFIX}')"
    ym = f"substr({name}, {at} + {len(TRIP_FILE_PREFIX)}, 7)"
    digits = f"translate({ym}, '123456789', '000000000') = '0000-00'"
    return f"CASE WHEN {at} > 0 AND {digits} THEN try_cast(concat({ym}, '-01') AS DATE) END"


def month_of_file(name: str) -> Column:
    return F.expr(month_of_file_sql(name))
