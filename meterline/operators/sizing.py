"""Size-checked broadcast.

A side is broadcast only after counting it: at most ``max_rows`` rows (a bounded, cheap
``limit(max_rows + 1).count()``) gives a broadcast hint; a larger side is left to a shuffle
join, which adaptive execution may still turn into a broadcast from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 500_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def hint(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast ``df`` when it was proven small (it or a frame it derives from by
    projection, filter or de-duplication, which cannot grow it)."""
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return hint(df, is_small(df, max_rows))
