"""Item-level reports on shop coverage, launches, sales frequency and prices."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.densify import pack_axis
from shelfcast.operators.history import DAY
from shelfcast.operators.ordering import add_row_numbers, top_n_per_group
from shelfcast.operators.validation import remap_shop_ids
from shelfcast.sources.schemas import PAIR_KEY
from shelfcast.sources.staging import checkpoint_and_count, prepare_lookup_table


def launches_by_month(sales: DataFrame) -> DataFrame:
    """Count launch-day rows and items per month, based on each item's first sale date across all shops."""
    return _count_launches(
        _first_rows(sales, ["item_id"]),
        sales,
        ["date_block_num"],
        "launch_rows",
        "new_items",
    )


def shop_launches_by_month(sales: DataFrame) -> DataFrame:
    """Count launch-day rows and items per canonical shop and month, based on first sale dates per original shop id."""
    launch_sales = remap_shop_ids(_first_rows(sales, ["item_id", "shop_id"]))
    keys = ["shop_id", "date_block_num"]
    return _count_launches(
        launch_sales, remap_shop_ids(sales), keys, "first_rows", "first_items"
    )


def count_pair_transactions(sales: DataFrame) -> DataFrame:
    """Count the rows per canonical shop and item."""
    return (
        remap_shop_ids(sales)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_transactions"))
    )


def item_frequencies(sales: DataFrame, min_frequency: int) -> DataFrame:
    """Return each item's row count, canonical shop count and row share; flag those with `min_frequency` or more rows."""
    n_rows = F.col("n_rows")
    by_item = count_pair_transactions(sales).groupBy("item_id")
    item_counts, total_rows = checkpoint_and_count(
        by_item.agg(
            F.sum("n_transactions").alias("n_rows"), F.count("*").alias("n_shops")
        ),
        weight=n_rows,
    )
    return item_counts.withColumns(
        {"row_share": n_rows / total_rows, "is_frequent": n_rows >= min_frequency}
    )


def busiest_items(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return each canonical shop's top `count` items by row count, breaking ties by lowest item id."""
    top_items = top_n_per_group(
        count_pair_transactions(sales),
        ["shop_id"],
        [F.desc("n_transactions"), "item_id"],
        count,
    )
    is_busiest = F.col("n_transactions") == F.max("n_transactions").over(
        Window.partitionBy("shop_id")
    )
    return top_items.select(
        "shop_id", "place", "item_id", "n_transactions", is_busiest.alias("is_busiest")
    )


def look_up_sales(sales: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the sales that match a row of `lookup_keys` on all its columns, such as date, shop and item."""
    return sales.join(
        prepare_lookup_table(lookup_keys.distinct()), lookup_keys.columns, "left_semi"
    ).select(*sales.columns)


def transactions_in_window(
    sales: DataFrame, pairs: DataFrame, start_date: date, n_days: int
) -> DataFrame:
    """Return the sales of the given canonical shop-item `pairs` for `n_days` from `start_date`, numbered by date."""
    in_window = remap_shop_ids(sales).filter(
        F.col("sale_date").between(start_date, start_date + timedelta(n_days - 1))
    )
    matched = look_up_sales(in_window, pairs.select(*PAIR_KEY)).withColumnRenamed(
        "item_cnt_day", "units"
    )
    order_by = ["sale_date", "item_price", "units"]
    return add_row_numbers(matched, PAIR_KEY, order_by).select(
        "shop_id", F.col("place").cast("int"), "item_id", *order_by
    )


def prices_across_shops(sales: DataFrame) -> DataFrame:
    """Return each item's mean price per day and canonical shop, with that day's price range across shops."""
    item_day_window = Window.partitionBy("item_id", "sale_date")
    return (
        remap_shop_ids(sales)
        .groupBy("item_id", "sale_date", "shop_id")
        .agg(F.avg("item_price").alias("item_price"))
        .withColumns(
            {
                "n_shops": F.count("*").over(item_day_window),
                "lowest_price": F.min("item_price").over(item_day_window),
                "highest_price": F.max("item_price").over(item_day_window),
            }
        )
    )


def item_days(sales: DataFrame) -> DataFrame:
    """Return each item's mean price and net units per day across all shops."""
    return sales.groupBy("item_id", "sale_date").agg(
        F.avg("item_price").alias("item_price"),
        F.sum("item_cnt_day").alias("item_cnt_day"),
    )


def pair_coverage(sales: DataFrame, pairs: DataFrame, last_month: int) -> DataFrame:
    """Classify each forecast pair by whether its item has sold in that shop, only in other shops or never."""
    pair_stats = (
        remap_shop_ids(sales)
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("pair_rows"),
            F.max("sale_date").alias("last_sale_date"),
            F.sum(
                F.when(F.col("date_block_num") == last_month, F.col("item_cnt_day"))
            ).alias("last_month_units"),
        )
        .repartition("item_id")
    )
    # Pack each item's shops into a map so that one join handles both the pair-level and item-level lookups.
    stats_by_item = pack_axis(
        pair_stats,
        ["item_id"],
        "shop_id",
        ["pair_rows", "last_sale_date", "last_month_units"],
    )
    history = (
        F.when(F.isnotnull("own"), "seen_pair")
        .when(F.isnotnull("packed"), "new_in_shop")
        .otherwise("new_item")
    )
    return (
        remap_shop_ids(pairs)
        .join(stats_by_item, "item_id", "left")
        .withColumn("own", F.try_element_at("packed", "shop_id"))
        .select("pair_id", *PAIR_KEY, history.alias("history"), "own.*")
        .fillna(0, ["pair_rows", "last_month_units"])
    )


def _first_rows(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with the earliest date in each `keys` group. Each task drops later rows before the shuffle."""
    return sales.withColumn(
        "place", F.rank().over(Window.partitionBy(*keys).orderBy(DAY))
    ).filter("place = 1")


def _count_launches(
    launch_sales: DataFrame,
    sales: DataFrame,
    keys: Sequence[str],
    row_count_col: str,
    item_count_col: str,
) -> DataFrame:
    """Count launch-day rows and their distinct items for every `keys` group in `sales`, even those with no launches."""
    flagged = launch_sales.select(*keys, "item_id", F.lit(True).alias("is_first"))
    return (
        flagged.unionByName(sales.select(*keys).distinct(), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("is_first").alias(row_count_col),
            F.count_distinct("item_id").alias(item_count_col),
        )
    )
