"""Daily sales aggregation and outlier removal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.functions.columns import all_of
from shelfcast.operators.quantiles import compute_outlier_bounds
from shelfcast.operators.validation import (
    keep_listed,
    filter_named_items,
    filter_named_shops,
)
from shelfcast.sources.schemas import DAY_KEY
from shelfcast.sources.staging import stage
from shelfcast.sources.tables import Catalog

Limits = Mapping[str, Sequence[float]]

# Valid ranges for daily sales, with exclusive bounds. The lower bound on units filters out returns.
UNIT_LIMITS: Limits = {"item_cnt_day": (0, 1000)}
DAILY_LIMITS: Limits = {**UNIT_LIMITS, "item_price": (0, 50000)}

OUTLIER_RULES = ("threshold", "iqr")
CLEAN_COLUMNS = (
    *DAY_KEY,
    "date_block_num",
    "item_category_id",
    "item_price",
    "item_cnt_day",
)


def within_limits(limits: Limits) -> Column:
    """Return a predicate that checks each column in `limits` is strictly between its bounds."""
    return all_of(
        (F.col(name) > lower) & (F.col(name) < upper)
        for name, (lower, upper) in limits.items()
    )


def within_iqr_fences(
    df: DataFrame, measures: Sequence[str], weight: Column | int = 1
) -> Column:
    """Return a predicate that checks each measure is within its IQR bounds. Scans `df` once to compute them.

    The bounds are inlined as literals, so the predicate can be pushed down to the Parquet scan.
    """
    bounds = compute_outlier_bounds(df, measures, weight)
    return all_of(
        F.col(name).between(lower, upper) for name, (lower, upper) in bounds.items()
    )


def validate_outlier_rule(rule: str) -> None:
    if rule not in OUTLIER_RULES:
        raise ConfigurationError(
            f"Unknown outlier rule {rule!r}; choose from {OUTLIER_RULES}"
        )


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate to one row per day, shop and item, with the earliest booking month, mean price and net units."""
    return sales.groupBy(*DAY_KEY).agg(
        F.min("date_block_num").alias("date_block_num"),
        F.avg("item_price").alias("item_price"),
        F.sum("item_cnt_day").alias("item_cnt_day"),
    )


def clean_daily_sales(
    sales: DataFrame,
    catalog: Catalog,
    rule: str = "threshold",
    limits: Limits = DAILY_LIMITS,
) -> DataFrame:
    """Aggregate sales by day, shop and item, dropping outliers and any shops or items not in the catalog.

    Rule 'threshold' applies `limits`; rule 'iqr' applies the IQR bounds of units and price.
    """
    validate_outlier_rule(rule)
    # Few rows share a key, so map-side aggregation would buffer a task's entire input: at least a full row group.
    daily_sales = keep_listed(
        aggregate_daily_sales(sales.repartition(*DAY_KEY)), catalog
    ).select(*CLEAN_COLUMNS)
    if rule == "threshold":
        return daily_sales.filter(within_limits(limits))
    daily_sales = stage(daily_sales, "merged-days")
    return daily_sales.filter(
        within_iqr_fences(daily_sales, ["item_cnt_day", "item_price"])
    )


def remove_sales_outliers(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep rows with valid units and a price within the IQR bounds of catalog-matched sales with valid units.

    Rows not in the catalog are left for `keep_listed`, so callers can aggregate before joining the catalog.
    """
    valid_sales = sales.filter(within_limits(UNIT_LIMITS))
    price_counts = (
        valid_sales.join(filter_named_shops(catalog.shops), "shop_id")
        .groupBy("item_id", "item_price")
        .count()
        .join(filter_named_items(catalog), "item_id")
    )
    return valid_sales.filter(
        within_iqr_fences(price_counts, ["item_price"], weight=F.col("count"))
    )
