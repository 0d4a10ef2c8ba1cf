"""Numeric expressions: rounding, guarded ratios and per-capita rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_CAPITA = 100000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Round half-even to two decimals as ``rint(x * 100) / 100``.

    This is what array rounding does on binary doubles, so 2.135 (stored just
    below) gives 2.13.  Adding 0.0 turns a negative zero into zero.
    """
    return F.rint(_col(x).cast("double") * 100) / 100 + F.lit(0.0)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL on a NULL or zero divisor."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def percent(num: Column | str, den: Column | str) -> Column:
    """``(num / den) * 100``; NULL on a NULL or zero divisor."""
    return ratio(num, den) * 100


def per_capita(value: Column | str, population: Column | str) -> Column:
    """``(value / population) * 100000``, unrounded; NULL on a NULL or zero population."""
    return ratio(value, population) * PER_CAPITA


def per_capita_rate(value: Column | str, population: Column | str) -> Column:
    """Per-capita rate rounded to two decimals: ``round2((v / population) * 100000)``."""
    return round2(per_capita(value, population))


def truncate(x: Column | str) -> Column:
    """Truncate toward zero to a whole number (bigint)."""
    return _col(x).cast("long")
