"""Value labels driven by a metric's display format.

Integer formats truncate toward zero and use thousands separators; a missing
value reads ``(unknown)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "(unknown)"

# Display formats of the metric catalog: a number style and a unit suffix.
FORMAT_INTEGER = "integer"
FORMAT_DECIMAL = "decimal"
FORMAT_PERCENT = "percent"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_label(value: Column | str, suffix: str = "") -> Column:
    """Truncate to a whole number, add thousands separators and an optional suffix."""
    v = _col(value)
    text = F.format_number(v.cast("double").cast("long"), 0)
    if suffix:
        text = F.concat(text, F.lit(suffix))
    return F.coalesce(text, F.lit(UNKNOWN))


def decimal_label(value: Column | str, places: int = 2, suffix: str = "") -> Column:
    """Fixed decimals with thousands separators and an optional suffix."""
    text = F.format_number(_col(value).cast("double"), places)
    if suffix:
        text = F.concat(text, F.lit(suffix))
    return F.coalesce(text, F.lit(UNKNOWN))


def label(value: Column | str, fmt: str, suffix: str = "") -> Column:
    """Label a value with one of the catalog formats."""
    if fmt == FORMAT_INTEGER:
        return integer_label(value, suffix)
    if fmt == FORMAT_PERCENT:
        return decimal_label(value, 2, suffix or "%")
    if fmt == FORMAT_DECIMAL:
        return decimal_label(value, 2, suffix)
    raise ValueError(f"unknown format {fmt!r}")
