"""Exponentially weighted statistics of daily series. Missing days are skipped, not treated as zero."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.schemas import to_ddl

SPANS = (14, 30)


def add_moving_statistics(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    spans: Sequence[int] = SPANS,
) -> DataFrame:
    """Add `<measure>_ema_<span>` and the bias-corrected `<measure>_std_<span>` as of each day.

    `df` must have one row per key and `sale_date`, so group size is bounded by the date range.
    """
    statistics = {
        f"{measure}_{label}_{span}": (measure, span, statistic)
        for measure in measures
        for label, statistic in (("ema", "mean"), ("std", "std"))
        for span in spans
    }

    def add_ewm_columns(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sale_date")
        for name, (measure, span, statistic) in statistics.items():
            pdf[name] = pdf[measure].ewm(span=span).aggregate(statistic)
        return pdf

    return df.groupBy(*keys).applyInPandas(
        add_ewm_columns, to_ddl(dict(df.dtypes) | dict.fromkeys(statistics, "double"))
    )


def pad_calendar(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row with null measures for every missing day between a series' first and last `sale_date`."""
    measures = [name for name in df.columns if name not in (*keys, "sale_date")]
    next_sale_date = F.lead("sale_date").over(
        Window.partitionBy(*keys).orderBy("sale_date")
    )
    is_observed = F.col("day") == F.col("sale_date")
    return (
        df.withColumn("gap_end", F.coalesce(F.date_sub(next_sale_date, 1), "sale_date"))
        .withColumn("day", F.explode(F.sequence("sale_date", "gap_end")))
        .withColumns({name: F.when(is_observed, F.col(name)) for name in measures})
        .select(*keys, F.col("day").alias("sale_date"), *measures)
    )


def get_latest_ema(
    df: DataFrame, keys: Sequence[str], spans: Sequence[int] = SPANS
) -> DataFrame:
    """Return each series' latest day and the exponential moving averages of its daily `units` as of that day."""

    def compute_ema(span: int) -> Column:
        weight = F.pow(1 - 2 / (span + 1), "age")
        return (F.sum(F.col("units") * weight) / F.sum(weight)).alias(
            f"units_ema_{span}"
        )

    recency_window = Window.partitionBy(*keys).orderBy(F.desc("sale_date"))
    return (
        df.withColumn("age", F.row_number().over(recency_window) - 1)
        .groupBy(*keys)
        .agg(
            F.max("sale_date").alias("last_date"),
            F.max_by("units", "sale_date").alias("last_units"),
            F.count("*").alias("n_days"),
            *map(compute_ema, spans),
        )
    )
