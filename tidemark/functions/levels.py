"""Fixed-threshold grading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Risk thresholds: above the first gives level 1, above the second level 2.
RISK_BOUNDS = (10, 50)


def risk_level(value: str | Column, bounds: tuple[int, int] = RISK_BOUNDS) -> Column:
    """2 when ``value`` is above ``bounds[1]``, 1 when above ``bounds[0]``, else 0; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    low, high = bounds
    return (F.when(v.isNull(), F.lit(None).cast("int"))
            .when(v > high, F.lit(2)).when(v > low, F.lit(1)).otherwise(F.lit(0)))


def grade_levels(df: DataFrame, col: str, bounds: tuple[int, int] = RISK_BOUNDS,
                 out: str = "level") -> DataFrame:
    return df.withColumn(out, risk_level(col, bounds))
