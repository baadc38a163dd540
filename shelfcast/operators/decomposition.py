"""Distributed STL decomposition of monthly sales series into trend, seasonal and residual components."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.kernels.arrow import flatten_lists, build_struct_lists
from shelfcast.kernels.seasons import leave_one_out_errors
from shelfcast.kernels.stl import decompose
from shelfcast.operators.densify import pack_axis


@dataclass(frozen=True)
class Seasonality:
    """STL settings: the period in months, the seasonal smoother window in cycles, and whether to downweight outliers."""

    period: int = 4
    seasonal_window: int = 7
    robust: bool = False

    def __post_init__(self):
        if self.period < 2 or self.seasonal_window < 3 or self.seasonal_window % 2 == 0:
            raise ConfigurationError(
                "The period must be 2 or more, and the seasonal window odd and 3 or more"
            )


def build_monthly_series(
    monthly_sales: DataFrame, keys: Sequence[str], month_range: tuple[int, int]
) -> DataFrame:
    """Collect `units` (one row per key and month) into zero-filled `observed` arrays covering `month_range`."""
    start, end = map(F.lit, month_range)
    observed = F.transform(
        F.sequence(start, end),
        lambda month: F.zeroifnull(F.col("packed")[month]["units"]),
    )
    return pack_axis(monthly_sales, keys, "date_block_num", ["units"]).select(
        *keys, start.alias("first_month"), observed.alias("observed")
    )


def decompose_series(
    series: DataFrame, keys: Sequence[str], seasonality: Seasonality
) -> DataFrame:
    """Return one row per series and `month_block`, where `trend`, `seasonal` and `resid` sum to `observed`.

    `weight` is the robustness weight, which drops from 1 to 0 as a robust fit treats the month as an outlier.
    """
    stl_params = astuple(seasonality)

    @F.arrow_udf(
        "array<struct<observed: bigint, trend: double, seasonal: double, weight: double>>"
    )
    def fit_stl(observed: pa.Array) -> pa.Array:
        values, lengths = flatten_lists(observed)
        unique_series, inverse = np.unique(
            values.reshape(len(lengths), -1), axis=0, return_inverse=True
        )
        trend, seasonal, weight = (
            arr[inverse].ravel()
            for arr in decompose(unique_series.astype(float), *stl_params)
        )
        return build_struct_lists(
            lengths, observed=values, trend=trend, seasonal=seasonal, weight=weight
        )

    # Sort identical series together so they are fitted once per batch and their components compress well on disk.
    return (
        series.sortWithinPartitions(F.xxhash64("observed"))
        .select(
            *keys,
            "first_month",
            F.posexplode(fit_stl("observed")).alias("month_no", "parts"),
        )
        .select(
            *keys,
            (F.col("first_month") + F.col("month_no")).alias("month_block"),
            "parts.*",
        )
        .withColumn("resid", F.col("observed") - F.col("trend") - F.col("seasonal"))
        .select(
            *keys, "month_block", "observed", "trend", "seasonal", "resid", "weight"
        )
    )


def compute_component_strengths(
    series: DataFrame, keys: Sequence[str], period: int
) -> DataFrame:
    """Compute each series' `held_out_rmse` and component strengths for a trend plus a seasonal cycle of `period`.

    A component's strength, from 0 to 1, is the relative reduction in squared error on held-out months compared with
    fitting the other component alone. It is null for constant series.
    """

    @F.arrow_udf("struct<both: double, trend: double, cycle: double>")
    def compute_errors(observed: pa.Array) -> pa.Array:
        errors = leave_one_out_errors(
            flatten_lists(observed)[0].reshape(len(observed), -1), period
        )
        return pa.StructArray.from_arrays(list(errors), ["both", "trend", "cycle"])

    def compute_strength(baseline: str) -> Column:
        error_reduction = 1 - F.try_divide("errors.both", f"errors.{baseline}")
        return F.when(
            F.array_min("observed") < F.array_max("observed"),
            F.greatest(error_reduction, F.lit(0.0)),
        )

    return series.withColumn("errors", compute_errors("observed")).select(
        *keys,
        F.sqrt("errors.both").alias("held_out_rmse"),
        compute_strength("cycle").alias("trend_strength"),
        compute_strength("trend").alias("seasonal_strength"),
    )
