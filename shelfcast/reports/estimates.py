"""Sketch-based approximations of the exact reports. Only sketches of bounded size are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns
from shelfcast.functions.dates import sale_year
from shelfcast.operators.cleaning import UNIT_LIMITS, within_limits
from shelfcast.operators.quantiles import iqr_bounds
from shelfcast.operators.validation import remap_shop_ids


def approx_outlier_bounds(sales: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate IQR price bounds (rank error about 1 / `accuracy`), with an exact count of the rows within them."""
    filtered = sales.filter(within_limits(UNIT_LIMITS))
    quartiles = F.percentile_approx("item_price", [0.25, 0.75], accuracy)
    estimate = (
        filtered.agg(quartiles[0].alias("q1"), quartiles[1].alias("q3"))
        .withColumns(dict(zip(("fence_low", "fence_high"), iqr_bounds())))
        .first()
    )
    # A sketch depends on input order, so convert the estimate to literals before counting rows against it.
    bounds = {
        name: F.lit(value).cast("double") for name, value in estimate.asDict().items()
    }
    is_inlier = F.col("item_price").between(bounds["fence_low"], bounds["fence_high"])
    return filtered.agg(
        F.count("*").alias("n_rows"),
        *alias_columns(bounds),
        F.count_if(is_inlier).alias("kept_rows")
    )


def approx_distinct_item_counts(
    sales: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct items per shop and year, per shop, per year and overall; the standard error is under 1%.

    HyperLogLog sketches are built once per shop and year, then merged for the coarser grains.
    """
    return (
        remap_shop_ids(sales)
        .groupBy("shop_id", sale_year("date_block_num").alias("sale_year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("item_id", log2_registers).alias("items"),
        )
        .cube("shop_id", "sale_year")
        .agg(
            F.lit(["shop_year", "shop", "year", "all"])[F.grouping_id()].alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        )
        .select("grain", "shop_id", "sale_year", "n_rows", "n_items")
    )


def approx_price_quartiles(sales: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate price quartiles per shop and month, with a relative rank error of about 1 / `accuracy`."""
    quartiles = F.percentile_approx("item_price", [0.25, 0.5, 0.75], accuracy)
    return (
        remap_shop_ids(sales)
        .groupBy("shop_id", "date_block_num")
        .agg(
            F.count("*").alias("n_rows"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("median_price"),
            quartiles[2].alias("q3"),
        )
    )
