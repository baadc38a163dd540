"""Exact quartiles and IQR outlier bounds.

Spark's exact `percentile` collects all distinct values of a group in one task. This module instead
computes value counts and their running total, which distributes the work across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import add_running_total

# Tukey's rule: values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def iqr_bounds() -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds, computed from the `q1` and `q3` columns."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `measures` into `measure_name` and `value` columns so they can all be processed in one pass."""
    return df.unpivot(list(id_columns), list(measures), "measure_name", "value")


def compute_distribution(
    df: DataFrame, keys: Sequence[str], column: str = "value", weight: Column | int = 1
) -> DataFrame:
    """Return each group's distinct values of `column`, with their frequency `n_rows` and its running total.

    Each input row counts as `weight` observations.
    """
    counts = df.groupBy(*keys, F.col(column).cast("double").alias("value")).agg(
        F.sum(F.lit(weight)).alias("n_rows")
    )
    return add_running_total(counts, keys, ["value"], F.col("n_rows"))


def quantile(q: float) -> Column:
    """Build a quantile aggregate over `compute_distribution` output, interpolated at zero-based position q * (n - 1)."""
    value = F.col("value")
    first_position = F.col("weight_before")
    position = q * (F.col("weight_total") - 1)
    lower = F.max(F.when(first_position <= F.floor(position), value))
    upper = F.max(F.when(first_position <= F.ceil(position), value))
    return lower + (upper - lower) * F.max(position % 1)


def five_number_summary(
    distribution: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the count, min, quartiles, max and any `extra_aggs` for each group of `compute_distribution` output."""
    return distribution.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_values"),
        F.min("value").alias("min_value"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median_value"),
        quantile(0.75).alias("q3"),
        F.max("value").alias("max_value"),
        *extra_aggs,
    )


def compute_outlier_bounds(
    df: DataFrame, measures: Sequence[str], weight: Column | int = 1
) -> dict[str, tuple[float, float]]:
    """Compute the exact `iqr_bounds` over all rows, for each measure that has non-null values."""
    values = unpivot_measures(
        df.withColumn("weight", F.lit(weight)), measures, ["weight"]
    ).filter(F.isnotnull("value"))
    bounds = (
        compute_distribution(values, ["measure_name"], weight=F.col("weight"))
        .groupBy("measure_name")
        .agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
        .select("measure_name", *iqr_bounds())
    )
    return {name: (lower, upper) for name, lower, upper in bounds.collect()}
