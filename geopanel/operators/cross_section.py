"""Cross-sections: one value per region, colour-scale limits, fills and legend breaks.

Global statistics are one-row aggregates used as scalar subqueries, never a
window over the whole table: they run in parallel with partial aggregation,
and each row reads the value without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAKS = 5


def robust_range(df: DataFrame, value: str = "value") -> DataFrame:
    """One row ``(lo, hi)``: the 5th and 95th percentiles (linear interpolation between
    closest ranks, NULLs ignored); if equal the 1st and 99th; if still equal the min and max."""
    stats = df.agg(
        F.expr(f"percentile(`{value}`, array(0.05, 0.95, 0.01, 0.99))").alias("_p"),
        F.min(value).cast("double").alias("_min"),
        F.max(value).cast("double").alias("_max"),
    )
    p05, p95, p01, p99 = (F.col("_p")[i] for i in range(4))
    return stats.select(
        F.when(p05 != p95, p05).when(p01 != p99, p01).otherwise(F.col("_min")).alias("lo"),
        F.when(p05 != p95, p95).when(p01 != p99, p99).otherwise(F.col("_max")).alias("hi"),
    )


def fill_with_minimum(df: DataFrame, value: str = "value", out: str = "filled") -> DataFrame:
    """Missing values take the cross-section's minimum; all missing stay missing."""
    lo = df.agg(F.min(value)).scalar()
    return df.withColumn(out, F.coalesce(F.col(value), lo))


def scale_breaks(limits: DataFrame) -> DataFrame:
    """Five evenly spaced breaks from lo to hi, and whether the scale is diverging."""
    kind = F.when((F.col("lo") < 0) & (F.col("hi") > 0), F.lit("diverging")).otherwise(F.lit("sequential"))
    return limits.select(F.explode(F.sequence(F.lit(0), F.lit(BREAKS - 1))).alias("i"), "lo", "hi").select(
        F.col("i").cast("int").alias("i"),
        (F.col("lo") + (F.col("i") * (F.col("hi") - F.col("lo"))) / F.lit(BREAKS - 1)).alias("value"),
        kind.alias("kind"),
    )
