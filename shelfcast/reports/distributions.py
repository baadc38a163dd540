"""Price and quantity distributions. All quantiles in this module are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.cleaning import DAILY_LIMITS, within_iqr_fences, within_limits
from shelfcast.operators.quantiles import (
    unpivot_measures,
    compute_distribution,
    iqr_bounds,
    five_number_summary,
    quantile,
)
from shelfcast.operators.validation import remap_shop_ids
from shelfcast.reports.trade import aggregate_monthly_sales
from shelfcast.sources.staging import checkpoint, prepare_lookup_table, stage


def describe(
    rows: DataFrame, columns: Sequence[str] = ("item_price", "item_cnt_day")
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and quartiles of each column's finite values in one pass."""
    distribution = compute_distribution(
        unpivot_measures(rows, columns).filter(is_finite("value")), ["measure_name"]
    )
    value, n_rows = F.col("value"), F.col("n_rows")
    summary = five_number_summary(
        distribution,
        ["measure_name"],
        (F.sum(value * n_rows) / F.sum(n_rows)).alias("mean_value"),
    )
    variance = F.try_divide(
        F.sum(n_rows * (value - F.col("mean_value")) ** 2), F.col("n_values") - 1
    )
    stats = (
        distribution.join(prepare_lookup_table(summary), "measure_name")
        .groupBy(*summary.columns)
        .agg(F.sqrt(variance).alias("std_value"))
    )
    all_measures = create_local_dataframe(
        rows.sparkSession, [[name] for name in columns], "measure_name string"
    )
    return all_measures.join(stats, "measure_name", "left").select(
        F.col("measure_name").alias("column_name"),
        F.zeroifnull("n_values").alias("n_values"),
        *(
            "mean_value",
            "std_value",
            "min_value",
            "q1",
            "median_value",
            "q3",
            "max_value",
        ),
    )


def box_statistics(sales: DataFrame) -> DataFrame:
    """Compute box plot statistics of price and units: unfiltered, within fixed thresholds and within IQR bounds."""
    value_counts = checkpoint(sales.groupBy("item_price", "item_cnt_day").count())
    outlier_filters = {
        "raw": F.lit(True),
        "threshold": within_limits(DAILY_LIMITS),
        "iqr": within_iqr_fences(
            value_counts, ["item_price", "item_cnt_day"], weight=F.col("count")
        ),
    }
    filtered = (
        value_counts.withColumns(outlier_filters)
        .unpivot(value_counts.columns, list(outlier_filters), "cleaning", "kept")
        .filter("kept")
        .withColumnRenamed("item_cnt_day", "units")
    )

    group_keys = ["cleaning", "measure_name"]
    distribution = compute_distribution(
        unpivot_measures(filtered, ["item_price", "units"], ["cleaning", "count"]),
        group_keys,
        weight=F.col("count"),
    )
    value = F.col("value")
    is_inlier = value.between(*iqr_bounds())
    return (
        distribution.join(
            prepare_lookup_table(five_number_summary(distribution, group_keys)),
            group_keys,
        )
        .groupBy(*group_keys, "n_values", "q1", "median_value", "q3")
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n_rows"))).alias("n_outliers"),
        )
    )


def price_histograms(sales: DataFrame) -> DataFrame:
    """Return each shop's non-empty price bins, using the finer of the Sturges and Freedman-Diaconis rules."""
    prices = compute_distribution(remap_shop_ids(sales), ["shop_id"], "item_price")
    min_price = F.col("min_value")
    n_bins = F.col("n_bins")
    bin_no = F.col("bin_no")
    price_range = F.col("max_value") - min_price
    # Compute ceil(log2(n)) as the bit length of n - 1 to avoid floating-point rounding.
    sturges = F.length(F.bin(F.col("n_values") - 1)) + 1
    freedman_diaconis = F.ceil(
        F.try_divide(price_range * F.cbrt("n_values"), 2 * (F.col("q3") - F.col("q1")))
    )
    assigned_bin = F.least(
        n_bins - 1, F.floor(n_bins * (F.col("value") - min_price) / price_range)
    )
    return (
        prices.join(
            prepare_lookup_table(five_number_summary(prices, ["shop_id"])), "shop_id"
        )
        .withColumn(
            "n_bins",
            F.when(price_range == 0, 1).otherwise(
                F.greatest(sturges, freedman_diaconis)
            ),
        )
        .withColumn("bin_no", F.when(price_range == 0, 0).otherwise(assigned_bin))
        .groupBy("shop_id", "bin_no", "n_bins")
        .agg(
            F.min(min_price + bin_no * price_range / n_bins).alias("bin_low"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def price_quantity_points(
    sales: DataFrame, price_below: float = 100000, units_below: int = 1000
) -> DataFrame:
    """Return the distinct points of the price-quantity scatter plot, with the row count for each."""
    return (
        sales.filter(
            (F.col("item_price") < price_below) & (F.col("item_cnt_day") < units_below)
        )
        .groupBy(F.col("item_cnt_day").alias("units"), "item_price")
        .agg(F.count("*").alias("n_rows"))
    )


def typical_month(sales: DataFrame) -> DataFrame:
    """Summarize shop-item pairs per month: mean units and price with 95% margins of error, and the median price."""

    def margin_of_error(measure: str) -> Column:
        return 1.96 * F.stddev_samp(measure) / F.sqrt(F.count("*"))

    monthly_sales = stage(
        aggregate_monthly_sales(sales).select(
            "month_block", "item_cnt", "mean_item_price"
        ),
        "monthly-cells",
    )
    means = monthly_sales.groupBy("month_block").agg(
        F.count("*").alias("n_cells"),
        F.avg("item_cnt").alias("mean_units"),
        margin_of_error("item_cnt").alias("units_band"),
        F.avg("mean_item_price").alias("mean_price"),
        margin_of_error("mean_item_price").alias("price_band"),
    )
    prices = compute_distribution(monthly_sales, ["month_block"], "mean_item_price")
    return means.join(
        prices.groupBy("month_block").agg(quantile(0.5).alias("median_price")),
        "month_block",
    )
