"""Correlations between price, units and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import correlation
from shelfcast.operators.validation import remap_shop_ids
from shelfcast.reports.trade import aggregate_daily_shop_sales
from shelfcast.sources.schemas import DAY_KEY, PAIR_KEY

# Sums and means of equal prices can differ by floating-point error; values within this range count as constant.
_MIN_VALUE_RANGE = 1e-6


def units_revenue_by_shop(sales: DataFrame) -> DataFrame:
    """Compute the correlation between daily units and daily revenue for each shop."""
    return (
        aggregate_daily_shop_sales(sales)
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("n_days"),
            correlation("units", "revenue", _MIN_VALUE_RANGE).alias("correlation"),
        )
    )


def price_units_correlation_by_pair(sales: DataFrame) -> DataFrame:
    """Compute the correlation between daily mean price and daily mean units for each shop-item pair.

    Daily aggregation barely reduces the row count, so repartition first and let both aggregations share one shuffle.
    """
    return (
        remap_shop_ids(sales)
        .repartition(*PAIR_KEY)
        .groupBy(*DAY_KEY)
        .agg(F.avg("item_price").alias("price"), F.avg("item_cnt_day").alias("units"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("n_days"),
            correlation("price", "units", _MIN_VALUE_RANGE).alias("correlation"),
        )
    )


def price_units_correlation_overall(sales: DataFrame) -> DataFrame:
    """Compute the row-level correlation between price and units across all sales."""
    return sales.agg(
        F.count("*").alias("n_rows"),
        correlation("item_price", "item_cnt_day").alias("correlation"),
    )
