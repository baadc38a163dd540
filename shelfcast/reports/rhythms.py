"""Time series reports on sales: autocorrelation, smoothing, trend and seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.frames import create_local_dataframe, stack
from shelfcast.operators.correlograms import (
    FULL_ACF,
    REGRESSION_PACF,
    WHOLE_MONTHS_ACF,
    WHOLE_MONTHS_PACF,
    compute_correlograms,
    build_daily_series,
    is_significant,
    select_top_lags,
)
from shelfcast.operators.decomposition import (
    Seasonality,
    build_monthly_series,
    compute_component_strengths,
    decompose_series,
)
from shelfcast.operators.partitioning import estimate_task_count
from shelfcast.operators.smoothing import SPANS, add_moving_statistics, pad_calendar
from shelfcast.operators.validation import remap_shop_ids
from shelfcast.reports.trade import aggregate_daily_shop_sales
from shelfcast.sources.schemas import MONTH_KEY, PAIR_KEY, SHOP_KEY
from shelfcast.sources.staging import checkpoint, checkpoint_and_count

CANDIDATE_METHODS = {"acf": FULL_ACF, "pacf": REGRESSION_PACF}


def shop_lags(sales: DataFrame, count: int = 10, max_acf_lag: int = 540) -> DataFrame:
    """Return each canonical shop's strongest lags, starting at lag 2 to skip the trivial one-day lag."""
    correlograms = _compute_shop_correlograms(sales).filter(
        (F.col("method") == "pacf") | (F.col("lag_days") <= max_acf_lag)
    )
    return select_top_lags(correlograms, SHOP_KEY, count, from_lag=2)


def find_significant_shop_lags(sales: DataFrame) -> DataFrame:
    """Return each canonical shop's lags whose correlation lies outside the 95% confidence band."""
    return (
        _compute_shop_correlograms(sales)
        .filter((F.col("lag_days") > 0) & is_significant())
        .drop("n_days")
    )


def find_top_pair_lags(sales: DataFrame, count: int) -> DataFrame:
    """Return the strongest lags of each canonical shop-item pair that has enough days with sales."""
    methods = {"acf": WHOLE_MONTHS_ACF, "pacf": WHOLE_MONTHS_PACF}
    correlograms = compute_correlograms(
        build_daily_series(remap_shop_ids(sales), PAIR_KEY), PAIR_KEY, methods
    )
    return select_top_lags(correlograms, PAIR_KEY, count, from_lag=1)


def find_candidate_lags(shop_series: DataFrame, count: int) -> DataFrame:
    """Return each shop's strongest lags over the full correlograms, as candidates for lag features."""
    correlograms = compute_correlograms(shop_series, SHOP_KEY, CANDIDATE_METHODS)
    return select_top_lags(correlograms, SHOP_KEY, count).drop("band", "is_significant")


def count_shared_lags(candidates: DataFrame, n_series: int, n_lags: int) -> DataFrame:
    """Count, per method and lag, how many of the `n_series` shops have that lag in the `find_candidate_lags` output."""
    method_lags = [
        (method, lag) for method in CANDIDATE_METHODS for lag in range(n_lags)
    ]
    # Regression estimates at lags near half the series length can fall far outside [-1, 1].
    clipped = F.greatest(F.lit(-1), F.least(F.lit(1), "correlation"))
    lag_stats = candidates.groupBy("method", "lag_days").agg(
        F.count("*").alias("n_shops"), F.avg(clipped).alias("mean_correlation")
    )
    return (
        create_local_dataframe(
            candidates.sparkSession, method_lags, "method string, lag_days int"
        )
        .join(lag_stats, ["method", "lag_days"], "left")
        .fillna(0, "n_shops")
        .withColumn("shop_share", F.try_divide("n_shops", F.lit(n_series)))
        .select("method", "lag_days", "n_shops", "shop_share", "mean_correlation")
    )


def shop_levels(sales: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Return smoothed daily units and revenue per canonical shop, with null rows for days it was closed."""
    return pad_calendar(
        add_moving_statistics(
            aggregate_daily_shop_sales(sales), SHOP_KEY, ["units", "revenue"], spans
        ),
        SHOP_KEY,
    )


def decompose_shop_series(sales: DataFrame, seasonality: Seasonality) -> DataFrame:
    """Decompose each canonical shop's monthly sales into trend and seasonality; skip series under two full periods."""
    return decompose_series(
        _filter_by_min_length(_build_monthly_shop_series(sales), seasonality),
        SHOP_KEY,
        seasonality,
    ).drop("weight")


def evaluate_seasonal_periods(sales: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Run `compute_component_strengths` per canonical shop and period; `place` ranks the periods by holdout RMSE."""
    series = _build_monthly_shop_series(sales)
    by_period = {
        n: compute_component_strengths(
            _filter_by_min_length(series, Seasonality(n)), SHOP_KEY, n
        )
        for n in periods
    }
    rank = F.row_number().over(
        Window.partitionBy(*SHOP_KEY).orderBy(F.round("held_out_rmse", 9), "period")
    )
    return stack(by_period, "period").withColumn("place", rank)


def decompose_pair_series(sales: DataFrame, seasonality: Seasonality) -> DataFrame:
    """Decompose each canonical shop-item pair's sales into trend and seasonality over the dataset's month range.

    Months with no rows or with negative net units count as zero demand. If the dataset spans fewer than two periods,
    the series is left-padded with zeros.
    """
    monthly_sales = (
        remap_shop_ids(sales)
        .groupBy(*MONTH_KEY)
        .agg(F.greatest(F.sum("item_cnt_day"), F.lit(0)).alias("units"))
    )
    monthly_sales, n_rows = checkpoint_and_count(monthly_sales)
    first_month, last_month = _get_month_range(monthly_sales)
    by_pair = monthly_sales.repartition(
        estimate_task_count(sales.sparkSession, n_rows), *PAIR_KEY
    )
    series = build_monthly_series(
        by_pair,
        PAIR_KEY,
        (min(first_month, last_month + 1 - 2 * seasonality.period), last_month),
    )
    return decompose_series(series, PAIR_KEY, seasonality).filter(
        F.col("month_block") >= first_month
    )


def _compute_shop_correlograms(sales: DataFrame) -> DataFrame:
    series = build_daily_series(remap_shop_ids(sales), SHOP_KEY)
    return compute_correlograms(
        series, SHOP_KEY, {"acf": FULL_ACF, "pacf": WHOLE_MONTHS_PACF}
    )


def _build_monthly_shop_series(sales: DataFrame) -> DataFrame:
    """Build each canonical shop's series over the dataset's months, excluding the last, which may be incomplete."""
    monthly_sales = (
        remap_shop_ids(sales)
        .groupBy(*SHOP_KEY, "date_block_num")
        .agg(F.sum("item_cnt_day").alias("units"))
    )
    monthly_sales = checkpoint(monthly_sales)
    first_month, last_month = _get_month_range(monthly_sales)
    return build_monthly_series(
        monthly_sales, SHOP_KEY, (first_month, max(first_month, last_month - 1))
    )


def _get_month_range(monthly_sales: DataFrame) -> tuple[int, int]:
    return tuple(
        monthly_sales.agg(F.min("date_block_num"), F.max("date_block_num"))
        .fillna(0)
        .first()
    )


def _filter_by_min_length(series: DataFrame, seasonality: Seasonality) -> DataFrame:
    return series.filter(F.size("observed") >= 2 * seasonality.period)
