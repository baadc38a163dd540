"""Distributed autocorrelation of daily sales series.

Spark aggregates sales by day and collects each series into an array. Its length is bounded by the
date range rather than sales volume, so NumPy can process it within a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.kernels.arrow import flatten_lists, build_struct_lists
from shelfcast.kernels.correlograms import ESTIMATORS, correlogram
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.operators.partitioning import repartition_across_cores
from shelfcast.sources.schemas import SHOP_KEY


@dataclass(frozen=True)
class Correlogram:
    """Correlogram settings: the estimator, maximum lag as a function of series length, and minimum series length."""

    estimator: str
    max_lag: Callable[[int], int]
    min_days: int = 2

    def __post_init__(self):
        if self.estimator not in ESTIMATORS:
            raise ConfigurationError(
                f"Unknown estimator {self.estimator!r}; choose from {tuple(ESTIMATORS)}"
            )


FULL_ACF = Correlogram("acf", lambda n_days: n_days - 1)
WHOLE_MONTHS_ACF = Correlogram(
    "acf", lambda n_days: min(30 * (n_days // 30), n_days - 1), min_days=30
)
# Partial autocorrelation can only be estimated for lags up to half the series length.
WHOLE_MONTHS_PACF = Correlogram(
    "yule_walker", lambda n_days: 30 * (n_days // 60), min_days=60
)
REGRESSION_PACF = Correlogram(
    "least_squares", lambda n_days: n_days // 2 - 1, min_days=4
)


def build_daily_series(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with `units` (daily totals in date order, omitting missing days) and `n_days`."""
    daily_sales = (
        sales.groupBy(*keys, "sale_date")
        .agg(F.sum("item_cnt_day").alias("units"))
        .repartition(*keys)
    )
    sorted_days = F.sort_array(F.collect_list(F.struct("sale_date", "units")))
    series = daily_sales.groupBy(*keys).agg(
        sorted_days["units"].alias("units"), F.count("*").cast("int").alias("n_days")
    )
    # Shop-level series are the longest, but so few that Spark would coalesce them into a single task.
    return repartition_across_cores(series) if tuple(keys) == SHOP_KEY else series


def compute_correlograms(
    series: DataFrame, keys: Sequence[str], methods: Mapping[str, Correlogram]
) -> DataFrame:
    """Return one row per series, `method` and `lag_days`, with `correlation` and its 95% confidence `band`.

    Constant series are skipped because their correlation is undefined.
    """
    has_min_length = F.col("n_days") >= min(
        config.min_days for config in methods.values()
    )
    return (
        series.filter(has_min_length & (F.array_min("units") < F.array_max("units")))
        .withColumns(
            {method: _correlogram_column(config) for method, config in methods.items()}
        )
        .unpivot([*keys, "n_days"], list(methods), "method", "curve")
        .select(
            *keys, "method", "n_days", F.posexplode("curve").alias("lag_days", "point")
        )
        .select(*keys, "method", "lag_days", "n_days", "point.*")
    )


def is_significant() -> Column:
    """Return a predicate for `compute_correlograms` rows whose correlation is outside the confidence band."""
    return F.abs("correlation") > F.col("band")


def select_top_lags(
    correlograms: DataFrame, keys: Sequence[str], n: int, from_lag: int = 0
) -> DataFrame:
    """Return the top `n` lags per series and method, ranked by absolute correlation plus band.

    Scores are rounded to six decimals so floating-point noise does not affect the ranking; ties go to the smaller lag.
    """
    score = F.round(F.abs("correlation") + F.col("band"), 6)
    candidates = correlograms.filter(F.col("lag_days") >= from_lag)
    return top_n_per_group(
        candidates, [*keys, "method"], [score.desc(), "lag_days"], n
    ).select(
        *keys,
        "method",
        "place",
        "lag_days",
        "correlation",
        "band",
        is_significant().alias("is_significant"),
    )


def _correlogram_column(config: Correlogram) -> Column:
    """Build an array column of the correlation and band at each lag of `units`; empty if the series is too short."""
    estimator = config.estimator
    max_lag = config.max_lag
    min_days = config.min_days

    @F.arrow_udf("array<struct<correlation: double, band: double>>")
    def estimate_correlograms(units: pa.Array) -> pa.Array:
        values, lengths = flatten_lists(units)
        curves = [
            (
                correlogram(estimator, series, max_lag(len(series)))
                if len(series) >= min_days
                else np.empty((2, 0))
            )
            for series in np.split(values.astype(float), lengths.cumsum()[:-1])
        ]
        correlations, bands = np.hstack(curves)
        return build_struct_lists(
            [curve.shape[1] for curve in curves], correlation=correlations, band=bands
        )

    return estimate_correlograms("units")
