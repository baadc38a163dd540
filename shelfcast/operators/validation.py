"""Cast raw sales rows, validate them against the catalog and label rejected rows with a reason.

The item catalog grows with the data, so no join here forces its broadcast. Spark broadcasts tables below its
threshold, and otherwise uses adaptive execution to split the skewed partitions of best-selling items.
It only splits very large partitions, so `keep_listed` avoids sorting all sales of such an item in one task.
Sales are joined to each stored table separately: Spark overestimates the size of a join between two
small tables by so much that it would shuffle all sales to join the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import DataError
from shelfcast.functions.columns import all_of, evaluate_once, first_matching_label
from shelfcast.functions.dates import parse_day
from shelfcast.functions.frames import stack
from shelfcast.functions.numbers import is_finite, truncate_to_long
from shelfcast.functions.shops import DUPLICATE_SHOP_IDS, has_name, canonical_shop_id
from shelfcast.sources.schemas import SALES_COLUMNS
from shelfcast.sources.staging import shuffle_hash_if_large, prepare_lookup_table
from shelfcast.sources.tables import Catalog

NAME_COLUMNS = ("item_name", "item_category_id", "item_category_name", "shop_name")


def with_parsed_day(raw: DataFrame) -> DataFrame:
    """Add `parsed_day`: `sale_date` parsed as a date, or null if parsing fails."""
    return raw.withColumn("parsed_day", evaluate_once(parse_day(F.col("sale_date"))))


def filter_valid_sales(raw: DataFrame) -> DataFrame:
    """Drop rows with nulls, invalid dates or invalid numbers. Parse dates and truncate units to integers."""
    return (
        with_parsed_day(raw)
        .filter(all_of(_value_checks().values()))
        .withColumns(
            {
                "sale_date": F.col("parsed_day"),
                "item_cnt_day": truncate_to_long("item_cnt_day"),
            }
        )
        .drop("parsed_day")
    )


def keep_listed(
    rows: DataFrame, catalog: Catalog, attach: Sequence[str] = ("item_category_id",)
) -> DataFrame:
    """Keep rows whose item, category and shop all have a name in the catalog, and add the `attach` columns."""
    items = catalog.items.filter(F.isnotnull("item_name")).drop(
        *{"item_name"} - set(attach)
    )
    return (
        rows.join(shuffle_hash_if_large(items), "item_id")
        .join(
            catalog.categories.filter(F.isnotnull("item_category_name")),
            "item_category_id",
        )
        .join(filter_named_shops(catalog.shops), "shop_id")
        .select(*rows.columns, *attach)
    )


def rejected_sales(raw: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """Return the raw rows that `filter_valid_sales` drops, with the first failed check as `reason`.

    If a catalog is given, also include rows that `keep_listed` drops. Batch input validates the distinct item ids
    and joins only the invalid ones back to the rows. A stream cannot be read twice, so it joins the catalog directly.
    """
    sales = with_parsed_day(raw)
    reasons = [_first_failed_check(_value_checks())]
    if catalog is not None:
        item_reason = _first_failed_check(_catalog_checks("item", "category")).alias(
            "item_fault"
        )
        if raw.isStreaming:
            sales = flag_items(sales, catalog).select("*", item_reason)
        else:
            sold_items = flag_items(raw.select("item_id").distinct(), catalog).select(
                "item_id", item_reason
            )
            sales = sales.join(
                prepare_lookup_table(sold_items.filter(F.isnotnull("item_fault"))),
                "item_id",
                "left",
            )
        sales = flag_shops(sales, catalog.shops)
        reasons += [F.col("item_fault"), _first_failed_check(_catalog_checks("shop"))]
    return sales.select(*raw.columns, F.coalesce(*reasons).alias("reason")).filter(
        F.isnotnull("reason")
    )


def filter_named_items(catalog: Catalog) -> DataFrame:
    """Return items with a non-null item name and category name."""
    categories = catalog.categories.filter(F.isnotnull("item_category_name"))
    return catalog.items.filter(F.isnotnull("item_name")).join(
        categories, "item_category_id", "left_semi"
    )


def filter_named_shops(shops: DataFrame) -> DataFrame:
    return shops.filter(has_name("shop_name"))


def flag_items(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Left join items and categories, adding `item_named` and `category_named` flags (null for unmatched ids)."""
    items = catalog.items.withColumn("item_named", F.isnotnull("item_name"))
    categories = catalog.categories.withColumn(
        "category_named", F.isnotnull("item_category_name")
    )
    return rows.join(items, "item_id", "left").join(
        categories, "item_category_id", "left"
    )


def flag_shops(rows: DataFrame, shops: DataFrame) -> DataFrame:
    """Left join shops, adding the `shop_named` flag (null for unmatched ids)."""
    return rows.join(
        shops.withColumn("shop_named", has_name("shop_name")), "shop_id", "left"
    )


def describe_items(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Left join the item name and category. Items whose category is not in the catalog are treated as unmatched."""
    items = catalog.items.join(catalog.categories, "item_category_id", "left_semi")
    return rows.join(items, "item_id", "left").join(
        catalog.categories, "item_category_id", "left"
    )


def with_empty_target(pairs: DataFrame) -> DataFrame:
    """Add a null target column, `item_cnt_month`, to the forecast pairs."""
    return pairs.withColumn("item_cnt_month", F.lit(None).cast("double"))


def enrich_forecast_pairs(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Add catalog names, the category and a null target column to the forecast pairs."""
    enriched = describe_items(pairs, catalog).join(catalog.shops, "shop_id", "left")
    return with_empty_target(enriched.select(*pairs.columns, *NAME_COLUMNS))


def require_unique_ids(catalog: Catalog) -> None:
    """Raise `DataError` if a catalog table has duplicate ids, since joining it would duplicate sales rows."""
    tables = {
        "item_id": catalog.items,
        "item_category_id": catalog.categories,
        "shop_id": catalog.shops,
    }
    ids = stack(
        {key: table.select(F.col(key).alias("id")) for key, table in tables.items()},
        "id_name",
    )
    if (
        duplicate := ids.groupBy("id_name", "id")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise DataError(
            f"{duplicate.id_name} {duplicate.id} is listed {duplicate['count']} times"
        )


def remap_shop_ids(
    rows: DataFrame, mapping: Mapping[int, int] = DUPLICATE_SHOP_IDS
) -> DataFrame:
    """Replace duplicate shop ids with their canonical ids, without merging rows."""
    return rows.withColumn("shop_id", canonical_shop_id("shop_id", mapping))


def _value_checks() -> dict[str, Column]:
    """Return the conditions a row's values must satisfy, keyed by rejection reason."""
    return {
        "missing_value": all_of(map(F.isnotnull, SALES_COLUMNS)),
        "bad_date": F.isnotnull("parsed_day"),
        "bad_number": is_finite("item_price")
        & truncate_to_long("item_cnt_day").isNotNull(),
    }


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    return first_matching_label({reason: ~passed for reason, passed in checks.items()})


def _catalog_checks(*dimensions: str) -> dict[str, Column]:
    """Return the conditions the `flag_items` and `flag_shops` flags must satisfy, keyed by rejection reason."""
    checks = {}
    for dimension in dimensions:
        is_named = F.col(f"{dimension}_named")
        checks |= {
            f"unknown_{dimension}": is_named.isNotNull(),
            f"unnamed_{dimension}": is_named,
        }
    return checks
