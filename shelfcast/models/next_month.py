"""One-month-ahead forecasting using only data from prior months.

The grid contains an item only in months in which it sold, so predicting a grid row's own month would
leak the fact that a sale occurred. Instead, each grid row predicts the next month, which may have no sales.
A shop-item pair with no grid row in the previous month is inactive. It gets the latest sales rate of inactive pairs,
scaled by the relative sales rates of inactive pairs in its shop and category over all prior months.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import DataError
from shelfcast.functions.columns import lookup_number
from shelfcast.functions.dates import month_index
from shelfcast.functions.numbers import is_finite
from shelfcast.models.least_squares import CrossProducts, cross_products
from shelfcast.operators.densify import pack_axis
from shelfcast.operators.history import MONTH, Lag, add_lags, pair_window
from shelfcast.sources.schemas import PAIR_KEY
from shelfcast.sources.staging import checkpoint, collect_small

_REACH = 2
_LAGS = [
    Lag(column, offset)
    for column in ("item_sales", "item_mean")
    for offset in range(1, _REACH + 1)
]
_NOVEMBER, _DECEMBER = 10, 11
_IDLE_GROUPS = ("shop_id", "item_category_id")
# Smoothing prior: a group's observed rate gets 50% weight when its expected sales equal this many units.
_PRIOR_UNITS = 50


def forecast(
    grid_df: DataFrame, pairs: DataFrame, items_df: DataFrame, month: int
) -> DataFrame:
    """Return each requested pair's forecast for `month`, with the previous month's actual sales and backtest forecast.

    `items_df` provides the categories. Each forecast uses only grid rows from before the month it predicts.
    """
    last_month = month - 1
    features = _feature_columns()
    products_by_month = _compute_monthly_cross_products(
        grid_df.filter(F.col(MONTH) <= last_month), features
    )

    backtest_expr, forecast_expr = (
        _predict_from_prior_months(target_month, products_by_month, features)
        for target_month in (last_month, month)
    )
    recent_df = _add_history_features(
        grid_df.filter(F.col(MONTH).between(last_month - 1 - _REACH, last_month))
    ).withColumn(
        "expected_next",
        F.when(F.col(MONTH) == last_month, forecast_expr).otherwise(backtest_expr),
    )
    pair_history_df = pack_axis(
        recent_df, PAIR_KEY, MONTH, ["item_sales", "expected_next"]
    )
    categorized_df = pairs.join(
        items_df.select("item_id", "item_category_id"), "item_id", "left"
    )
    requested_df = checkpoint(
        categorized_df.join(pair_history_df, list(PAIR_KEY), "left")
    )
    inactive_sales_df = checkpoint(
        _aggregate_inactive_pair_sales(grid_df.filter(F.col(MONTH) <= last_month))
    )

    def get_grid_row(month_num: int) -> Column:
        return F.try_element_at("packed", F.lit(month_num))

    def get_units(month_num: int) -> Column:
        return F.zeroifnull(get_grid_row(month_num)["item_sales"])

    def predict_units(target_month: int) -> Column:
        relative_rate = reduce(
            mul,
            (
                _relative_sales_rate(
                    inactive_sales_df.filter(F.col(MONTH) < target_month), key
                )
                for key in _IDLE_GROUPS
            ),
        )
        prior_inactive_df = requested_df.filter(get_grid_row(target_month - 2).isNull())
        base_rate = prior_inactive_df.agg(
            F.try_divide(F.sum(get_units(target_month - 1)), F.sum(relative_rate))
        ).scalar()
        return F.greatest(
            F.coalesce(
                get_grid_row(target_month - 1)["expected_next"],
                base_rate * relative_rate,
            ),
            F.lit(0.0),
        )

    return requested_df.select(
        "pair_id",
        *PAIR_KEY,
        get_units(last_month).alias("last_month_units"),
        predict_units(last_month).alias("backtest_cnt_month"),
        predict_units(month).alias("item_cnt_month"),
    )


def validate_forecasts(forecasts_df: DataFrame, pairs: DataFrame) -> None:
    """Raise `DataError` unless every pair has exactly one finite, non-negative forecast."""
    valid_df = forecasts_df.filter(
        is_finite("item_cnt_month") & (F.col("item_cnt_month") >= 0)
    )
    counts_df = (
        pairs.join(valid_df, "pair_id", "left")
        .groupBy("pair_id")
        .agg(F.count("item_cnt_month").alias("n"))
    )
    if invalid_row := counts_df.filter(F.col("n") != 1).first():
        raise DataError(
            f"Pair {invalid_row.pair_id} has {invalid_row.n} usable forecasts"
        )


def _aggregate_inactive_pair_sales(grid_df: DataFrame) -> DataFrame:
    """Count rows and sum units by month, shop and category for pairs with no grid row in the previous month."""
    has_prior_month = F.equal_null(
        F.lag(MONTH).over(pair_window(MONTH)) + 1, F.col(MONTH)
    )
    return (
        grid_df.withColumn("had_row", has_prior_month)
        .filter(~F.col("had_row") & (F.col(MONTH) > 0))
        .groupBy(MONTH, *_IDLE_GROUPS)
        .agg(F.count("*").alias("n_rows"), F.sum("item_sales").alias("units"))
    )


def _relative_sales_rate(inactive_sales_df: DataFrame, key: str) -> Column:
    """Return a shop's or category's inactive-pair sales rate relative to the overall rate, smoothed toward 1."""
    groups = collect_small(
        inactive_sales_df.groupBy(key).sum("n_rows", "units"), f"values of {key}"
    )
    overall_rate = sum(units for _, _, units in groups) / max(
        sum(n_rows for _, n_rows, _ in groups), 1
    )
    relative_rates = {
        value: (units + _PRIOR_UNITS) / (n_rows * overall_rate + _PRIOR_UNITS)
        for value, n_rows, units in groups
    }
    return lookup_number(key, relative_rates, default=1.0)


def _add_history_features(grid_df: DataFrame) -> DataFrame:
    """Add `item_mean` (the item's mean monthly units across shops) and the lags of `item_mean` and `item_sales`."""
    item_mean = F.avg("item_sales").over(Window.partitionBy("item_id", MONTH))
    return add_lags(grid_df.withColumn("item_mean", item_mean), MONTH, _LAGS)


def _feature_columns() -> list[Column]:
    item_mean = F.col("item_mean")
    month_of_year = month_index(MONTH)
    return [
        F.col("item_sales"),
        item_mean,
        *(F.col(lag.name) for lag in _LAGS),
        # Small counts are mostly noise and regress to the mean; large counts persist.
        F.sqrt("item_sales"),
        F.sqrt(item_mean),
        # Sales of newly launched items decay at a different rate than those of established items.
        F.when(
            F.col("item_mean_lag_1") + F.col("item_mean_lag_2") == 0, item_mean
        ).otherwise(0),
        # Seasonality: sales peak in December and drop in January, in proportion to the item's sales level.
        F.when(month_of_year == _NOVEMBER, item_mean).otherwise(0),
        F.when(month_of_year == _DECEMBER, item_mean).otherwise(0),
    ]


def _compute_monthly_cross_products(
    grid_df: DataFrame, features: list[Column]
) -> dict[int, CrossProducts]:
    """Compute the cross products of each month's units with the previous month's features."""
    # The variance of counts grows with their mean; without weights, a few best sellers would dominate the fit.
    weight = F.col("n_shops") / (1 + F.col("item_sales") + F.col("item_mean"))
    histories_df = _deduplicate_histories(grid_df).filter(F.col(MONTH) >= _REACH)
    return cross_products(
        histories_df, features, "next_units", group=F.col(MONTH) + 1, weight=weight
    )


def _deduplicate_histories(grid_df: DataFrame) -> DataFrame:
    """Return distinct `_add_history_features` and `next_units` values per item and month, counted in `n_shops`.

    Most shops sell zero or one unit of an item, so the result has far fewer rows than the grid.
    """
    offsets = range(1, _REACH + 1)
    n_shops = F.col("n_shops")
    lag_names = {offset: Lag("item_sales", offset).name for offset in offsets}
    unit_cols = {
        name: _units_at_offset(-offset) for offset, name in lag_names.items()
    } | {"next_units": _units_at_offset(1)}
    deduplicated_df = (
        grid_df.withColumns(unit_cols)
        .groupBy("item_id", MONTH, "item_sales", *unit_cols)
        .agg(F.count("*").alias("n_shops"))
    )

    def get_item_mean(offset: int) -> Column:
        window = (
            Window.partitionBy("item_id").orderBy(MONTH).rangeBetween(-offset, -offset)
        )
        return F.sum(F.col("item_sales") * n_shops).over(window) / F.sum(n_shops).over(
            window
        )

    mean_cols = {
        Lag("item_mean", offset).name: F.when(F.isnotnull(name), get_item_mean(offset))
        for offset, name in lag_names.items()
    }
    return deduplicated_df.withColumns(
        {"item_mean": get_item_mean(0), **mean_cols}
    ).fillna(0, [*unit_cols, *mean_cols])


def _units_at_offset(offset: int) -> Column:
    """Return the pair's units `offset` months ahead (back if negative), or null if that month has no grid row."""
    window = pair_window(MONTH)
    target_month = F.col(MONTH).cast("bigint") + offset
    row_offsets = range(offset, 0, -1 if offset > 0 else 1)
    return F.coalesce(
        *(
            F.when(
                F.lead(MONTH, n).over(window) == target_month,
                F.lead("item_sales", n).over(window),
            )
            for n in row_offsets
        )
    )


def _predict_from_prior_months(
    target_month: int,
    products_by_month: Mapping[int, CrossProducts],
    features: list[Column],
) -> Column:
    """Predict next month's units from a linear fit on months before `target_month`; if none, use current units."""
    prior_products = [
        products
        for month, products in products_by_month.items()
        if month < target_month
    ]
    return (
        reduce(add, prior_products).best_line().at(features)
        if prior_products
        else F.col("item_sales").cast("double")
    )
