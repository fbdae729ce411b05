"""Decoding tables and dashboard labels.

These values are fixed by the data model and the dashboard, so they are stated here as
plain data and turned into column expressions by the helpers below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes with a known provider name; every other code decodes to UNKNOWN_VENDOR.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
}
UNKNOWN_VENDOR = "Unknown Vendor"

# The payment dimension's fixed members: payment type code and method name.
PAYMENT_METHODS = [
    (0, "Voided trip"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
]

# Dashboard month labels for months 1 to 12.
MONTH_LABELS = ["Jan", "Fév", "Mar", "Avr", "Mai", "Juin", "Juil", "Aoû", "Sep", "Oct", "Nov", "Déc"]

# Dashboard weekday labels, Monday (1) to Sunday (7).
WEEKDAY_LABELS = ["Lun", "Mar", "Mer", "Jeu", "Ven", "Sam", "Dim"]


def _sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode_vendor(code: Column | str, names: dict[int, str] | None = None, unknown: str = UNKNOWN_VENDOR) -> Column:
    """Vendor name of a vendor code; codes without a name give ``unknown``.

    ``code`` is a column name (built as one SQL expression) or a Column.
    """
    names = VENDOR_NAMES if names is None else names
    if isinstance(code, str):
        cases = " ".join(f"WHEN {k} THEN {_sql_text(v)}" for k, v in names.items())
        return F.expr(f"CASE {code} {cases} ELSE {_sql_text(unknown)} END")
    expr = None
    for key, name in names.items():
        expr = F.when(code == key, F.lit(name)) if expr is None else expr.when(code == key, F.lit(name))
    return F.lit(unknown) if expr is None else expr.otherwise(F.lit(unknown))


def decode_payment(code: Column | str, methods: list[tuple[int, str]] | None = None) -> Column:
    """Payment method of a payment type code; unknown codes give NULL."""
    methods = PAYMENT_METHODS if methods is None else methods
    if isinstance(code, str):
        cases = " ".join(f"WHEN {k} THEN {_sql_text(v)}" for k, v in methods)
        return F.expr(f"CASE {code} {cases} END")
    expr = None
    for key, name in methods:
        expr = F.when(code == key, F.lit(name)) if expr is None else expr.when(code == key, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def ordinal_label(value: Column | str, labels: list[str]) -> Column:
    """Label of a 1-based ordinal; values outside 1..len(labels) give NULL."""
    if isinstance(value, str):
        items = ", ".join(_sql_text(v) for v in labels)
        return F.expr(f"try_element_at(array({items}), CAST({value} AS INT))")
    return F.try_element_at(F.array(*[F.lit(s) for s in labels]), value.cast("int"))


def month_label(month: Column | str) -> Column:
    return ordinal_label(month, MONTH_LABELS)


def weekday_label(day: Column | str) -> Column:
    return ordinal_label(day, WEEKDAY_LABELS)


def hour_label(hour: Column | str) -> Column:
    """'0h' to '23h'."""
    if isinstance(hour, str):
        return F.expr(f"concat(CAST({hour} AS STRING), 'h')")
    return F.concat(hour.cast("string"), F.lit("h"))
