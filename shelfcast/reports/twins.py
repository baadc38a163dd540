"""Duplicate sales reports: items recorded more than once in the same shop on the same day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import explode_records
from shelfcast.operators.history import pair_window
from shelfcast.reports.items import look_up_sales
from shelfcast.sources.schemas import DAY_KEY, PAIR_KEY


def twins(sales: DataFrame) -> DataFrame:
    """Return the row count, price statistics and net units for each duplicated (date, shop, item) key."""
    # Nearly all keys are unique. Filtering them out first keeps them out of the distinct price count's shuffle.
    is_duplicate = (
        F.count("*").over(Window.partitionBy("item_id", "shop_id", "sale_date")) > 1
    )
    duplicate_groups = (
        sales.withColumn("is_twin", is_duplicate).filter("is_twin").groupBy(*DAY_KEY)
    )
    return duplicate_groups.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("item_price").alias("n_prices"),
        F.min("item_price").alias("min_price"),
        F.max("item_price").alias("max_price"),
        F.sum("item_cnt_day").alias("units"),
    )


def get_duplicate_rows(sales: DataFrame) -> DataFrame:
    """Return all sales rows with a duplicated (date, shop, item) key."""
    return look_up_sales(sales, twins(sales).select(*DAY_KEY))


def summarize_prices_after_duplicates(sales: DataFrame, n_days: int) -> DataFrame:
    """For each duplicated key, summarize the shop-item pair's rows and prices over the `n_days` starting on that date.

    To avoid copying rows into every window that contains them, each (date, price) is mapped to the
    interval of window start dates for which it is that price's first occurrence. A window's distinct
    price count is then the number of intervals that cover its start date. Every window function spans
    at most one row per day, regardless of how many rows and prices a pair has.
    """
    daily_stats = _price_runs_by_day(
        look_up_sales(sales, twins(sales).select(*PAIR_KEY)), n_days
    )
    base_window = pair_window(F.unix_date("sale_date"))
    cumulative_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_window = base_window.rangeBetween(Window.currentRow, n_days - 1)
    lifetime_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metrics = {
        "n_rows": F.sum("day_rows").over(forward_window),
        "n_days": F.count("lowest").over(forward_window),
        "n_prices": F.sum(F.col("runs_opened") - F.col("runs_closed")).over(
            cumulative_window
        )
        + F.col("runs_closed"),
        "min_price": F.min("lowest").over(forward_window),
        "max_price": F.max("highest").over(forward_window),
        "lifetime_rows": F.sum("day_rows").over(lifetime_window),
    }
    return (
        daily_stats.withColumns(metrics)
        .filter(F.col("day_rows") > 1)
        .select(*DAY_KEY, *metrics)
    )


def _price_runs_by_day(sales: DataFrame, n_days: int) -> DataFrame:
    """Return the number of price intervals starting and ending, the row count and the price range per pair and day."""
    previous_date = F.lag("sale_date").over(
        Window.partitionBy(*PAIR_KEY, "item_price").orderBy("sale_date")
    )
    interval_start = F.greatest(
        F.date_sub("sale_date", n_days - 1), F.date_add(previous_date, 1)
    )
    start_event = {
        "sale_date": F.col("run_start"),
        "n_rows": F.lit(0),
        "price": F.lit(None),
    }
    end_event = {
        "sale_date": F.col("sale_date"),
        "n_rows": F.col("count"),
        "price": F.col("item_price"),
    }
    return (
        sales.groupBy(*DAY_KEY, "item_price")
        .count()
        .withColumn("run_start", interval_start)
        .select(*PAIR_KEY, explode_records([start_event, end_event]))
        .groupBy(*DAY_KEY)
        .agg(
            F.count_if(F.isnull("price")).alias("runs_opened"),
            F.count("price").alias("runs_closed"),
            F.sum("n_rows").alias("day_rows"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
