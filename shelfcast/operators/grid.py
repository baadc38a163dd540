"""The monthly grid: for each month, the cross product of the shops and items with sales in that month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import revenue
from shelfcast.operators.cleaning import remove_sales_outliers
from shelfcast.operators.densify import pack_axis, unpack_axis
from shelfcast.operators.partitioning import estimate_task_count
from shelfcast.operators.validation import keep_listed
from shelfcast.sources.schemas import MONTH_KEY
from shelfcast.sources.staging import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    collect_small,
)
from shelfcast.sources.tables import Catalog

GRID_MEASURES = ("item_price", "item_sales", "item_revenue")

_ITEM_MONTH_KEY = ("item_id", "date_block_num", "item_category_id")


@dataclass(frozen=True)
class MonthlyGrid:
    """The grid's `rows`, its sorted `months`, and `trading`, a small table of the active shops in each month."""

    rows: DataFrame
    months: list[int]
    trading: DataFrame


def build_grid(
    sales: DataFrame, catalog: Catalog, from_month: int | None = None
) -> MonthlyGrid:
    """Remove outliers, aggregate catalog-matched sales by month, shop and item, and zero-fill missing rows.

    Months before `from_month` contribute to the price IQR bounds but are excluded from the output.

    Only item-months with sales are checkpointed and shuffled, as one row each; they are exploded into
    dense rows whenever the grid is read. The result is partitioned by item, and an item has at most
    one row per month and shop, so lags and first-occurrence flags need only a sort within partitions.
    """
    clean_sales = remove_sales_outliers(sales, catalog)
    if from_month is not None:
        clean_sales = clean_sales.filter(F.col("date_block_num") >= from_month)
    totals = clean_sales.groupBy(*MONTH_KEY).agg(
        F.avg("item_price").alias("item_price"),
        F.sum("item_cnt_day").alias("item_sales"),
        F.sum(revenue()).alias("item_revenue"),
    )
    # A single shuffle by item is reused for packing and, if the catalog is too large to broadcast, for its join.
    matched = keep_listed(totals.repartition("item_id"), catalog)
    item_months, n_item_months = checkpoint_and_count(
        pack_axis(matched, _ITEM_MONTH_KEY, "shop_id", GRID_MEASURES)
    )

    month_shops = checkpoint(
        item_months.select(
            "date_block_num", F.explode(F.map_keys("packed")).alias("shop_id")
        )
        .distinct()
        .groupBy("date_block_num")
        .agg(F.sort_array(F.collect_list("shop_id")).alias("shop_ids"))
    )
    shop_counts = dict(
        collect_small(
            month_shops.select("date_block_num", F.size("shop_ids")), "months"
        )
    )

    n_tasks = estimate_task_count(
        sales.sparkSession, n_item_months * max(shop_counts.values(), default=0)
    )
    with_shops = item_months.join(
        broadcast_if_small(month_shops, sum(shop_counts.values())), "date_block_num"
    )
    dense_grid = unpack_axis(
        with_shops.repartition(n_tasks, "item_id"),
        _ITEM_MONTH_KEY,
        "shop_id",
        F.col("shop_ids"),
    )
    return MonthlyGrid(
        rows=dense_grid.fillna(0, GRID_MEASURES).select(
            *MONTH_KEY, "item_category_id", *GRID_MEASURES
        ),
        months=sorted(shop_counts),
        trading=month_shops.select(
            "date_block_num", F.explode("shop_ids").alias("shop_id")
        ),
    )
