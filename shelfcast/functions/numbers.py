"""Numeric expressions that handle invalid values safely, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(column) < math.inf


def truncate_to_long(column: str) -> Column:
    """Truncate toward zero, returning null if the value is not finite or overflows a 64-bit integer."""
    return F.col(column).try_cast("bigint")


def revenue() -> Column:
    """Compute revenue as price times units sold. Negative for returned items."""
    return F.col("item_price") * F.col("item_cnt_day")


def has_variation(column: str, min_range: float = 0.0) -> Column:
    """Return an aggregate that checks whether the group's range (max - min) is nonzero and at least `min_range`."""
    value_range = F.max(column).cast("double") - F.min(column)
    return value_range >= min_range if min_range else value_range > 0


def correlation(x: str, y: str, min_range: float = 0.0) -> Column:
    """Aggregate to the Pearson correlation, or null if either column is constant (where `corr` raises in ANSI mode)."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variation(x, min_range) & has_variation(y, min_range) & ~F.isnan(pearson),
        pearson,
    )
