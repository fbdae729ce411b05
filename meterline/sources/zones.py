"""The zone lookup.

The lookup arrives as a CSV (``LocationID, Borough, Zone, service_zone``) or as a table. The
text 'N/A' and the empty string stand for unknown and become NULL; every other text is kept
byte for byte (no trimming, case change or Unicode normalisation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import ZONE_LOOKUP_SCHEMA

UNKNOWN_MARKERS = ("N/A", "")


def _unknown_to_null_sql(c: str) -> str:
    markers = ", ".join("'" + m + "'" for m in UNKNOWN_MARKERS)
    return f"CASE WHEN `{c}` IN ({markers}) THEN NULL ELSE `{c}` END AS {c}"


def clean_zone_lookup(zones: DataFrame) -> DataFrame:
    """Zone lookup rows with lower-case columns and unknown markers as NULL."""
    zones = zones.toDF(*[c.lower() for c in zones.columns])
    return zones.selectExpr(
        "CAST(locationid AS INT) AS locationid", *[_unknown_to_null_sql(c) for c in ("borough", "zone", "service_zone")]
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV (with a header) under an explicit schema."""
    raw = (
        spark.read.option("header", "true")
        .option("nullValue", "N/A")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(ZONE_LOOKUP_SCHEMA)
        .csv(path)
    )
    return clean_zone_lookup(raw)
