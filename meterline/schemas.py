"""Column lists and Spark schemas of the trip files, the warehouse and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine money columns of a trip, in file order.
AMOUNT_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Columns of a trip file after lower-casing, with the types the warehouse stores.
TRIP_FILE_FIELDS = [
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.LongType()),
] + [(c, T.DoubleType()) for c in AMOUNT_COLUMNS]

TRIP_FILE_COLUMNS = [name for name, _ in TRIP_FILE_FIELDS]

TRIP_FILE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FILE_FIELDS])

# Warehouse rows: the file a row came from, the trip columns and the file's month.
WAREHOUSE_COLUMNS = ["source_file"] + TRIP_FILE_COLUMNS + ["source_month"]

WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), True)]
    + list(TRIP_FILE_SCHEMA.fields)
    + [T.StructField("source_month", T.DateType(), True)]
)

MONEY = T.DecimalType(10, 2)

VENDOR_COLUMNS = ["id_vendor", "vendor_name"]
PAYMENT_COLUMNS = ["id_payment_type", "payment_method"]
ZONE_COLUMNS = ["id_zone", "borough", "name_zone", "service_zone"]
TIME_COLUMNS = ["id_time", "year", "month", "day", "hour", "minute", "seconde", "week", "trimester"]

FACT_KEY_COLUMNS = [
    "id_vendor",
    "id_time_pickup",
    "id_time_dropoff",
    "id_zone_pickup",
    "id_zone_dropoff",
    "id_payment_type",
]
FACT_COLUMNS = FACT_KEY_COLUMNS + AMOUNT_COLUMNS + ["source_month"]

FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType(), True) for c in FACT_KEY_COLUMNS]
    + [T.StructField(c, MONEY, True) for c in AMOUNT_COLUMNS]
    + [T.StructField("source_month", T.DateType(), True)]
)

VENDOR_SCHEMA = T.StructType(
    [T.StructField("id_vendor", T.IntegerType(), True), T.StructField("vendor_name", T.StringType(), True)]
)
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("id_payment_type", T.IntegerType(), True),
        T.StructField("payment_method", T.StringType(), True),
    ]
)
ZONE_SCHEMA = T.StructType(
    [T.StructField("id_zone", T.IntegerType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ("borough", "name_zone", "service_zone")]
)
TIME_SCHEMA = T.StructType([T.StructField(c, T.IntegerType(), True) for c in TIME_COLUMNS])

# Quarantined trip rows: the warehouse row and the first reason it was rejected.
QUARANTINE_SCHEMA = T.StructType(list(WAREHOUSE_SCHEMA.fields) + [T.StructField("reason", T.StringType(), True)])

# The zone lookup as it arrives (column names lower-cased).
ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("locationid", T.IntegerType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# Columns of the joined analysis frame, plus the weekday of the pickup.
STAR_COLUMNS = [
    "vendor_name",
    "month",
    "week",
    "day",
    "hour",
    "zone_pickup",
    "zone_dropoff",
    "total_amount",
    "payment_method",
    "weekday",
]

MART_TABLES = [
    "dimension_vendor",
    "dimension_time",
    "dimension_zone",
    "dimension_payment",
    "fact_yellow_taxi",
]
