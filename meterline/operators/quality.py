"""The mart's declarative data-quality suite, evaluated as Spark jobs.

A suite is a list of ``Check`` values. Metrics are computed per table with as few passes as
possible: one aggregation gives the row count, every missing count and every range check of
a table; one grouping-sets aggregation gives all of its duplicate counts. Schema checks read
only the table's schema. A check passes when its metric is 0 (above 0 for row_count);
otherwise its outcome is its severity ('warn' or 'fail'). Tables are checked independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import AMOUNT_COLUMNS, FACT_KEY_COLUMNS, MART_TABLES, TIME_COLUMNS


@dataclass(frozen=True)
class Check:
    table: str
    check_type: str
    column: str | None = None
    severity: str = "fail"
    low: int | None = None
    high: int | None = None


# Columns each table must have (names compared in lower case).
REQUIRED_COLUMNS = {
    "dimension_vendor": ["id_vendor", "vendor_name"],
    "dimension_payment": ["id_payment_type", "payment_method"],
    "dimension_zone": ["id_zone", "borough", "name_zone", "service_zone"],
    "dimension_time": TIME_COLUMNS,
    "fact_yellow_taxi": FACT_KEY_COLUMNS + AMOUNT_COLUMNS,
}

# Declared type family of the typed columns; id_zone_dropoff carries no declared type.
COLUMN_TYPES = {
    "dimension_vendor": {"id_vendor": "integer"},
    "dimension_payment": {"id_payment_type": "integer", "payment_method": "varchar"},
    "dimension_zone": {"id_zone": "integer", "borough": "varchar", "name_zone": "varchar", "service_zone": "varchar"},
    "dimension_time": {c: "integer" for c in TIME_COLUMNS},
    "fact_yellow_taxi": {
        **{c: "integer" for c in ["id_vendor", "id_time_pickup", "id_time_dropoff", "id_zone_pickup", "id_payment_type"]},
        **{c: "numeric" for c in AMOUNT_COLUMNS},
    },
}


def default_suite() -> list[Check]:
    """The 36 daily checks: row count and schema per table, 18 missing, 6 duplicate, 2 range."""
    checks = []
    for t in ("dimension_vendor", "dimension_payment", "dimension_zone", "dimension_time", "fact_yellow_taxi"):
        checks.append(Check(t, "row_count"))
        checks.append(Check(t, "schema"))
    missing = {
        "dimension_vendor": [("id_vendor", "fail"), ("vendor_name", "fail")],
        "dimension_payment": [("id_payment_type", "fail"), ("payment_method", "warn")],
        "dimension_zone": [("id_zone", "fail"), ("borough", "warn"), ("name_zone", "fail"), ("service_zone", "warn")],
        "dimension_time": [(c, "fail") for c in ("id_time", "year", "month", "day", "week", "trimester")],
        "fact_yellow_taxi": [(c, "fail") for c in ("id_time_pickup", "id_time_dropoff", "id_zone_pickup", "id_zone_dropoff")],
    }
    duplicate = {
        "dimension_vendor": [("id_vendor", "fail"), ("vendor_name", "warn")],
        "dimension_payment": [("id_payment_type", "fail"), ("payment_method", "warn")],
        "dimension_zone": [("id_zone", "fail")],
        "dimension_time": [("id_time", "fail")],
    }
    for t, cols in missing.items():
        checks += [Check(t, "missing_count", c, sev) for c, sev in cols]
    for t, cols in duplicate.items():
        checks += [Check(t, "duplicate_count", c, sev) for c, sev in cols]
    checks.append(Check("dimension_time", "invalid_count", "month", "fail", 1, 12))
    checks.append(Check("dimension_time", "invalid_count", "day", "fail", 1, 31))
    return checks


REPORT_SCHEMA = "table_name string, check_type string, column_name string, metric_value bigint, severity string, outcome string"


def table_gate(spark: SparkSession, tables: dict[str, DataFrame | None], expected: list[str] | None = None) -> DataFrame:
    """Per expected table: present, and suite_runs (true exactly when all are present)."""
    expected = expected or MART_TABLES
    present = [(t, tables.get(t) is not None) for t in expected]
    runs = all(p for _, p in present)
    return spark.createDataFrame([(t, p, runs) for t, p in present], "table_name string, present boolean, suite_runs boolean")


def _type_family(dt: T.DataType) -> str:
    if isinstance(dt, T.IntegerType):
        return "integer"
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "varchar"
    if isinstance(dt, T.DecimalType):
        return "numeric"
    return dt.simpleString()


def _fields(df: DataFrame | None) -> dict[str, T.DataType]:
    return {} if df is None else {f.name.lower(): f.dataType for f in df.schema.fields}


def required_columns(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Per (table, required column): present. A missing table has every column absent."""
    rows = []
    for t, cols in REQUIRED_COLUMNS.items():
        fields = _fields(tables.get(t))
        rows += [(t, c, c.lower() in fields) for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def column_types(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Per typed column: expected family, actual type name (NULL when absent), ok."""
    rows = []
    for t, cols in COLUMN_TYPES.items():
        fields = _fields(tables.get(t))
        for c, family in cols.items():
            dt = fields.get(c.lower())
            actual = None if dt is None else dt.simpleString()
            rows.append((t, c, family, actual, dt is not None and _type_family(dt) == family))
    return spark.createDataFrame(rows, "table_name string, column_name string, expected string, actual string, ok boolean")


def _schema_problems(tables: dict[str, DataFrame | None], table: str) -> int:
    fields = _fields(tables.get(table))
    missing = sum(1 for c in REQUIRED_COLUMNS.get(table, []) if c.lower() not in fields)
    wrong = sum(
        1
        for c, family in COLUMN_TYPES.get(table, {}).items()
        if c.lower() in fields and _type_family(fields[c.lower()]) != family
    )
    return missing + wrong


def table_metrics(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """Metrics of one table's row-count, missing, range and duplicate checks in two passes.

    Returns table_name, check_type, column_name, metric_value.
    """
    spark = df.sparkSession
    cols = {f.name.lower(): f.name for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("m0")]
    labels = [("row_count", None)]
    for ch in checks:
        if ch.check_type == "missing_count" and ch.column.lower() in cols:
            aggs.append(F.count_if(F.col(cols[ch.column.lower()]).isNull()).alias(f"m{len(aggs)}"))
            labels.append(("missing_count", ch.column))
        elif ch.check_type == "invalid_count" and ch.column.lower() in cols:
            c = F.col(cols[ch.column.lower()])
            aggs.append(F.count_if(c.isNotNull() & ~c.between(ch.low, ch.high)).alias(f"m{len(aggs)}"))
            labels.append(("invalid_count", ch.column))
    one = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(kind).alias("check_type"),
                F.lit(col).cast("string").alias("column_name"),
                F.col(f"m{i}").cast("bigint").alias("metric_value"),
            )
            for i, (kind, col) in enumerate(labels)
        ]
    )
    parts = [one.select(F.explode(pairs).alias("p")).select(F.lit(table).alias("table_name"), "p.*")]

    dup_cols = [ch.column for ch in checks if ch.check_type == "duplicate_count" and ch.column.lower() in cols]
    if dup_cols:
        parts.append(duplicate_metrics(df.select(*[F.col(cols[c.lower()]).alias(c) for c in dup_cols]), table, dup_cols))
    absent = [
        (table, ch.check_type, ch.column, None)
        for ch in checks
        if ch.check_type in ("missing_count", "invalid_count", "duplicate_count") and ch.column.lower() not in cols
    ]
    if absent:
        parts.append(spark.createDataFrame(absent, "table_name string, check_type string, column_name string, metric_value bigint"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_metrics(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Per column: the number of distinct non-NULL values occurring in more than one row.

    All columns are counted in one grouping-sets aggregation, partially aggregated per task,
    so a value held by a large share of the rows moves as one row per task.
    """
    n = len(columns)
    grouped = df.groupingSets([[c] for c in columns], *columns).agg(
        F.count(F.lit(1)).alias("_rows"), F.grouping_id().alias("_gid")
    )
    name = None
    key = None
    for i, c in enumerate(columns):
        hit = F.col("_gid") == (1 << n) - 1 - (1 << (n - 1 - i))
        name = F.when(hit, F.lit(c)) if name is None else name.when(hit, F.lit(c))
        key = F.when(hit, F.col(c).cast("string")) if key is None else key.when(hit, F.col(c).cast("string"))
    repeated = grouped.select(name.alias("column_name"), key.alias("_key"), "_rows").where(
        F.col("_key").isNotNull() & (F.col("_rows") > 1)
    )
    found = repeated.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("metric_value"))
    spark = df.sparkSession
    wanted = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return wanted.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        F.lit("duplicate_count").alias("check_type"),
        "column_name",
        F.coalesce(F.col("metric_value"), F.lit(0)).cast("bigint").alias("metric_value"),
    )


def run_suite(spark: SparkSession, tables: dict[str, DataFrame | None], checks: list[Check] | None = None) -> DataFrame:
    """Grade every check: table_name, check_type, column_name, metric_value, severity, outcome.

    When a table of the suite is missing, no check is evaluated and the report holds one
    'table_gate' row per table instead (metric 1 when missing).
    """
    checks = checks or default_suite()
    suite_tables = sorted({c.table for c in checks}, key=lambda t: MART_TABLES.index(t) if t in MART_TABLES else 99)
    gate = table_gate(spark, tables, suite_tables)
    if not all(tables.get(t) is not None for t in suite_tables):
        return gate.select(
            "table_name",
            F.lit("table_gate").alias("check_type"),
            F.lit(None).cast("string").alias("column_name"),
            (~F.col("present")).cast("bigint").alias("metric_value"),
            F.lit("fail").alias("severity"),
            F.when(F.col("present"), F.lit("pass")).otherwise(F.lit("fail")).alias("outcome"),
        )

    metrics = []
    for t in suite_tables:
        mine = [c for c in checks if c.table == t]
        metrics.append(table_metrics(tables[t], t, mine))
    schema_rows = [(t, "schema", None, _schema_problems(tables, t)) for t in suite_tables]
    metrics.append(spark.createDataFrame(schema_rows, "table_name string, check_type string, column_name string, metric_value bigint"))
    measured = reduce(lambda a, b: a.unionByName(b), metrics)

    declared = spark.createDataFrame(
        [(c.table, c.check_type, c.column, c.severity) for c in checks],
        "table_name string, check_type string, column_name string, severity string",
    )
    # measured has at most one row per declared check
    joined = declared.join(
        F.broadcast(measured),
        (declared.table_name == measured.table_name)
        & (declared.check_type == measured.check_type)
        & declared.column_name.eqNullSafe(measured.column_name),
        "left",
    ).select(declared.table_name, declared.check_type, declared.column_name, measured.metric_value, declared.severity)
    passed = F.when(F.col("check_type") == "row_count", F.col("metric_value") > 0).otherwise(F.col("metric_value") == 0)
    return joined.select(
        "table_name",
        "check_type",
        "column_name",
        "metric_value",
        "severity",
        F.when(F.coalesce(passed, F.lit(False)), F.lit("pass")).otherwise(F.col("severity")).alias("outcome"),
    )


def metric_rows(report: DataFrame, check_type: str, value_name: str) -> DataFrame:
    """One check type of a report as table_name, column_name, <value_name>."""
    return report.where(F.col("check_type") == check_type).select(
        "table_name", "column_name", F.col("metric_value").alias(value_name)
    )


CODED_COLUMNS = ["vendorid", "passenger_count", "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type"]


def code_drift(rows: DataFrame) -> DataFrame:
    """Per file month and coded column, how far its values depart from the month before.

    ``shift_pct`` is half the sum of the differences between the values' percentages in this month
    and in ``previous_month``, the latest earlier one with rows; NULL counts as a value.
    ``new_values`` counts the values that no earlier month has. Both are NULL in the first month.

    Each month's counts also stand as the previous ones of the month after it, so one aggregation
    brings both together.
    """
    plain = {f.name: f"`{f.name}` + 0D" if isinstance(f.dataType, T.DoubleType) else f"`{f.name}`" for f in rows.schema}  # -0.0 is 0.0
    pairs = ", ".join(f"struct('{c}' AS column_name, string({plain[c]}) AS value)" for c in CODED_COLUMNS)
    values = rows.where("source_month IS NOT NULL").select("source_month", F.explode(F.expr(f"array({pairs})")).alias("v")).select("source_month", "v.*")
    counts = values.groupBy("source_month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumns({
        "share": F.col("n") * 100 / F.sum("n").over(Window.partitionBy("source_month", "column_name")),
        "first": F.min("source_month").over(Window.partitionBy("column_name", "value")),
    })
    # one row per file month reaches this window, so a single partition is bounded
    order = Window.partitionBy(F.lit(1)).orderBy("source_month")
    months = rows.select("source_month").where("source_month IS NOT NULL").distinct()
    months = months.withColumns({"previous_month": F.lag("source_month").over(order), "next_month": F.lead("source_month").over(order)})
    now = counts.selectExpr("source_month", "column_name", "value", "share", "0D AS before", "value IS NOT NULL AND first = source_month AS new")
    then = counts.join(months, "source_month").where("next_month IS NOT NULL").selectExpr("next_month AS source_month", "column_name", "value", "0D AS share", "share AS before", "false AS new")
    both = now.unionByName(then).groupBy("source_month", "column_name", "value").agg(F.sum("share").alias("share"), F.sum("before").alias("before"), F.bool_or("new").alias("new"))
    drift = both.groupBy("source_month", "column_name").agg(
        F.expr("sum(if(value IS NULL, share, 0D))").alias("null_share_pct"), F.count_if("new").alias("new_values"), F.expr("sum(abs(share - before)) / 2").alias("shift_pct")
    )
    later = F.col("previous_month").isNotNull()
    return drift.join(months, "source_month").select(
        "source_month", "column_name", "previous_month", "null_share_pct", F.when(later, F.col("new_values")).alias("new_values"), F.when(later, F.col("shift_pct")).alias("shift_pct")
    )
