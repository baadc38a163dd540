"""Time-series jobs per shop or shop-item pair. Duplicate shop IDs are mapped to their canonical ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.correlograms import (
    FULL_ACF,
    REGRESSION_PACF,
    WHOLE_MONTHS_ACF,
    WHOLE_MONTHS_PACF,
    Correlogram,
    compute_correlograms,
    build_daily_series,
)
from shelfcast.operators.decomposition import Seasonality
from shelfcast.operators.smoothing import SPANS
from shelfcast.operators.validation import remap_shop_ids
from shelfcast.plans import job
from shelfcast.plans.inputs import read_sales
from shelfcast.reports import rhythms, trade
from shelfcast.sources.schemas import PAIR_KEY, SHOP_KEY
from shelfcast.sources.staging import checkpoint_and_count
from shelfcast.sources.versioned import store
from shelfcast.sources.workspace import resolve_output_folder


@job
def shop_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per shop and trading day, the series analysed by the shop-level jobs."""
    return trade.aggregate_daily_shop_sales(read_sales(spark, data_dir))


@job
def shop_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation (ACF) of each shop's daily units at all lags, with a 95% confidence band.

    Peaks indicate weekly and yearly seasonality. Days without rows are excluded, so lags are measured in trading days.
    """
    return _compute_correlograms(spark, data_dir, SHOP_KEY, "acf", FULL_ACF)


@job
def shop_pacf_yule_walker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Yule-Walker partial autocorrelation (PACF) of each shop's daily units over whole months of lags.

    PACF measures each lag's contribution after controlling for shorter lags, which helps select lag features.
    """
    return _compute_correlograms(spark, data_dir, SHOP_KEY, "pacf", WHOLE_MONTHS_PACF)


@job
def shop_pacf_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least-squares PACF of each shop's daily units for lags up to half the series length.

    Less biased than the Yule-Walker estimator, but unstable at the longest lags, where it can fall outside [-1, 1].
    """
    return _compute_correlograms(spark, data_dir, SHOP_KEY, "pacf", REGRESSION_PACF)


@job
def pair_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of each shop-item pair with at least 30 days of sales."""
    return _compute_correlograms(spark, data_dir, PAIR_KEY, "acf", WHOLE_MONTHS_ACF)


@job
def pair_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF of each shop-item pair with at least 60 days of sales."""
    return _compute_correlograms(spark, data_dir, PAIR_KEY, "pacf", WHOLE_MONTHS_PACF)


@job
def shop_top_lags(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the highest-scoring ACF and PACF lags for each shop.

    The score is the absolute correlation plus the confidence band. Lag 1 is excluded, as it nearly always ranks first.
    """
    return rhythms.shop_lags(read_sales(spark, data_dir), count)


@job
def shop_significant_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's lags that are significant at 95% confidence. By contrast, top lags favour wide bands."""
    return rhythms.find_significant_shop_lags(read_sales(spark, data_dir))


@job
def pair_top_lags(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the highest-scoring lags for each shop-item pair."""
    return rhythms.find_top_pair_lags(read_sales(spark, data_dir), count)


@job
def lag_consensus(
    spark: SparkSession,
    data_dir: str,
    count: int = 12,
    lags_below: int = 600,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the fraction of shops with each lag in their top `count`. Write the per-shop lags to `shop_lags`."""
    folder = resolve_output_folder(spark, "lag_consensus", output_dir)
    series_df, n_series = checkpoint_and_count(_read_series(spark, data_dir, SHOP_KEY))
    candidates_df = store(
        rhythms.find_candidate_lags(series_df, count), f"{folder}/shop_lags"
    ).read()
    return rhythms.count_shared_lags(candidates_df, n_series, lags_below)


@job
def shop_moving_averages(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = SPANS
) -> DataFrame:
    """Compute exponentially weighted means and standard deviations of each shop's daily units and revenue.

    Smooths out weekly seasonality to show level and volatility. Days without rows have null measures and no weight.
    """
    return rhythms.shop_levels(read_sales(spark, data_dir), spans)


@job
def shop_stl(
    spark: SparkSession, data_dir: str, period: int = 4, seasonal_window: int = 7
) -> DataFrame:
    """Run STL decomposition on each shop's monthly units, excluding the last month because it may be incomplete."""
    return rhythms.decompose_shop_series(
        read_sales(spark, data_dir), Seasonality(period, seasonal_window)
    )


@job
def shop_season_strength(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (2, 4, 12)
) -> DataFrame:
    """Rank seasonal periods by forecast accuracy on each shop's holdout months; `place` 1 is the best period."""
    return rhythms.evaluate_seasonal_periods(read_sales(spark, data_dir), periods)


@job
def pair_stl_robust(
    spark: SparkSession, data_dir: str, period: int = 4, seasonal_window: int = 7
) -> DataFrame:
    """Run robust STL decomposition on each shop-item pair's monthly units, leaving outliers in the remainder.

    Each series is zero-filled to cover all months in the dataset. The outlier threshold is based on months with sales
    and their adjacent months, which preserves the trend of short-lived items.
    """
    return rhythms.decompose_pair_series(
        read_sales(spark, data_dir), Seasonality(period, seasonal_window, robust=True)
    )


def _read_series(spark: SparkSession, data_dir: str, keys: Sequence[str]) -> DataFrame:
    return build_daily_series(remap_shop_ids(read_sales(spark, data_dir)), keys)


def _compute_correlograms(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    name: str,
    kind: Correlogram,
) -> DataFrame:
    correlograms_df = compute_correlograms(
        _read_series(spark, data_dir, keys), keys, {name: kind}
    )
    return correlograms_df.drop("method").withColumnRenamed("correlation", name)
