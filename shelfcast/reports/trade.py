"""Daily, monthly and yearly sales aggregates at company, category, city and shop level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_index, sale_year
from shelfcast.functions.numbers import revenue
from shelfcast.operators.densify import zero_fill
from shelfcast.operators.encoding import add_label_codes
from shelfcast.operators.geography import extract_shop_cities
from shelfcast.operators.validation import remap_shop_ids
from shelfcast.sources.schemas import PAIR_KEY
from shelfcast.sources.staging import checkpoint, stage

MONTHLY_MEASURES = (
    "mean_item_price",
    "item_cnt",
    "mean_item_cnt_day",
    "transactions",
    "item_revenue",
)


def aggregate_monthly_sales(
    sales: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the `MONTHLY_MEASURES` per month, canonical shop and item.

    Repartition first, so that each task holds aggregation state for its own partition rather than a whole row group.
    """
    return (
        remap_shop_ids(sales)
        .repartition("date_block_num", *PAIR_KEY)
        .groupBy(F.col("date_block_num").alias("month_block"), *extra_keys, *PAIR_KEY)
        .agg(
            F.avg("item_price").alias("mean_item_price"),
            F.sum("item_cnt_day").alias("item_cnt"),
            F.avg("item_cnt_day").alias("mean_item_cnt_day"),
            F.count("*").alias("transactions"),
            F.sum(revenue()).alias("item_revenue"),
        )
    )


def monthly_table(sales: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Aggregate monthly sales for named shops and categorized items, adding city code, category and calendar columns.

    Each row's city comes from its original shop id, before shop ids are remapped.
    """
    monthly_sales = aggregate_monthly_sales(
        sales.join(extract_shop_cities(shops), "shop_id"), ["city_name"]
    )
    categorized = stage(
        monthly_sales.join(_item_categories(items), "item_id"), "monthly-cells"
    )
    return add_label_codes(categorized, "city_name", "city_id").select(
        "month_block",
        "city_id",
        *PAIR_KEY,
        "item_category_id",
        *MONTHLY_MEASURES,
        *_month_labels()
    )


def densify_monthly_sales(sales: DataFrame) -> DataFrame:
    """Return monthly sales for every combination of observed month, shop and item, zero-filling missing ones."""
    return zero_fill(
        stage(aggregate_monthly_sales(sales), "monthly-cells"),
        ["item_id"],
        ["month_block", "shop_id"],
    )


def company_months(sales: DataFrame) -> DataFrame:
    """Aggregate company-wide units and revenue per month."""
    return (
        sales.groupBy(F.col("date_block_num").alias("month_block"))
        .agg(
            F.sum("item_cnt_day").alias("item_cnt"),
            F.sum(revenue()).alias("item_revenue"),
        )
        .select("month_block", *_month_labels(), "item_cnt", "item_revenue")
    )


def aggregate_daily_shop_sales(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue per canonical shop and sale date."""
    return (
        remap_shop_ids(sales)
        .groupBy("shop_id", "sale_date")
        .agg(F.sum("item_cnt_day").alias("units"), F.sum(revenue()).alias("revenue"))
    )


def category_years(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate units and distinct item counts per year and category."""
    yearly_item_sales = _aggregate_yearly_by_item(
        _aggregate_yearly_by_pair(sales)
    ).join(_item_categories(items), "item_id")
    return _aggregate_yearly_by_group(
        yearly_item_sales, "item_category_id", ["item_cnt"]
    )


def city_years(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Aggregate units and distinct item counts per year and city."""
    return _aggregate_yearly_by_group(
        _aggregate_yearly_by_pair(
            sales.join(extract_shop_cities(shops), "shop_id"), ["city_name"]
        ),
        "city_name",
        ["item_cnt"],
    )


def shop_years(sales: DataFrame) -> DataFrame:
    """Aggregate units, revenue and distinct item counts per year and canonical shop."""
    return _aggregate_yearly_by_group(
        _aggregate_yearly_by_pair(sales),
        "shop_id",
        ["item_cnt", "item_revenue"],
        items_repeat=False,
    )


def city_directory(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Return each city's code, its canonical shops with sales and its number of month-shop-item combinations."""
    cities = checkpoint(
        _aggregate_yearly_by_pair(
            sales.join(extract_shop_cities(shops), "shop_id"), ["city_name"]
        )
        .groupBy("city_name")
        .agg(
            F.sort_array(F.collect_set("shop_id")).alias("shop_ids"),
            F.sum("n_cells").alias("n_cells"),
        )
    )
    return add_label_codes(cities, "city_name", "city_id").select(
        "city_name",
        "city_id",
        "shop_ids",
        F.size("shop_ids").cast("bigint").alias("n_shops"),
        "n_cells",
    )


def _month_labels() -> list[Column]:
    return [
        sale_year("month_block").alias("sale_year"),
        month_index("month_block").alias("month_index"),
    ]


def _item_categories(items: DataFrame) -> DataFrame:
    return items.select("item_id", "item_category_id").filter(
        F.isnotnull("item_category_id")
    )


def _aggregate_yearly_by_pair(
    sales: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by year, canonical shop and item. A bitmask counts distinct months without a second shuffle."""
    month_bit = F.call_function("shiftleft", F.lit(1), month_index("date_block_num"))
    return (
        remap_shop_ids(sales)
        .groupBy(sale_year("date_block_num").alias("sale_year"), *extra_keys, *PAIR_KEY)
        .agg(
            F.sum("item_cnt_day").alias("item_cnt"),
            F.sum(revenue()).alias("item_revenue"),
            F.bit_count(F.bit_or(month_bit)).alias("n_cells"),
        )
    )


def _aggregate_yearly_by_item(yearly_pair_sales: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("item_cnt", "n_cells"))
    return yearly_pair_sales.groupBy("sale_year", "item_id").agg(*totals)


def _aggregate_yearly_by_group(
    yearly_sales: DataFrame,
    group_col: str,
    measures: Sequence[str],
    items_repeat: bool = True,
) -> DataFrame:
    """Aggregate by year and group, zero-filling the years in which a group had no sales.

    Pass `items_repeat=False` when items are unique within each year and group to avoid the distinct-count shuffle.
    """
    n_items = F.count_distinct("item_id") if items_repeat else F.count("item_id")
    yearly_totals = yearly_sales.groupBy("sale_year", group_col).agg(
        *(F.sum(name).alias(name) for name in (*measures, "n_cells")),
        n_items.alias("n_items")
    )
    return zero_fill(checkpoint(yearly_totals), [group_col], ["sale_year"])
