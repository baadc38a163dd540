"""Profiling and data quality audits of the source data. Invalid and duplicate rows are included."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import DataError
from shelfcast.functions.dates import month_number
from shelfcast.functions.frames import stack
from shelfcast.functions.numbers import is_finite
from shelfcast.functions.shops import DUPLICATE_SHOP_IDS
from shelfcast.operators.geography import extract_shop_cities
from shelfcast.operators.validation import (
    NAME_COLUMNS,
    describe_items,
    flag_items,
    flag_shops,
    remap_shop_ids,
    rejected_sales,
    with_empty_target,
    with_parsed_day,
)
from shelfcast.sources.tables import Catalog


def missing_values(raw: DataFrame, pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Count nulls and NaNs per column in the sales ('train') and forecast pairs ('test'), joined to catalog names."""
    return stack(
        {
            "train": _count_missing_values(raw, catalog),
            "test": _count_missing_values(with_empty_target(pairs), catalog),
        },
        "dataset",
    )


def require_no_missing_values(audit: DataFrame, dataset_name: str) -> None:
    """Raise `DataError` if any column failed the `missing_values` audit."""
    if missing_counts := dict(
        audit.filter(~F.col("passed")).select("column_name", "n_missing").collect()
    ):
        raise DataError(f"Missing values in {dataset_name}: {missing_counts}")


def count_rule_violations(
    raw: DataFrame, catalog: Catalog, city_coords: DataFrame
) -> DataFrame:
    """Count the sales rows that violate each date, id, city and quantity rule. A row may violate several."""
    row_rules = {
        "bad_date": F.isnotnull("sale_date") & F.isnull("parsed_day"),
        "block_mismatch": F.col("date_block_num") != month_number("parsed_day"),
        "unknown_shop": F.isnotnull("shop_id") & F.isnull("shop_named"),
        "unknown_city": F.isnotnull("shop_named") & F.isnull("city_name"),
        "fractional_count": is_finite("item_cnt_day")
        & (F.col("item_cnt_day") != F.rint("item_cnt_day")),
    }
    item_rules = {
        "unknown_item": F.isnotnull("item_id") & F.isnull("item_named"),
        "unknown_category": F.isnotnull("item_named") & F.isnull("category_named"),
    }
    geocoded_shops = extract_shop_cities(catalog.shops).join(
        city_coords, "city_name", "left_semi"
    )
    enriched = flag_shops(with_parsed_day(raw), catalog.shops).join(
        geocoded_shops, "shop_id", "left"
    )
    return _count_rule_matches(
        enriched, row_rules, partial(flag_items, catalog=catalog), item_rules
    ).select("rule", F.col("n_matches").alias("n_rows"), "passed")


def rejections_by_shop(raw: DataFrame, catalog: Catalog) -> DataFrame:
    """Count rejected rows per shop and reason, with their first and last booking months."""
    return (
        rejected_sales(raw, catalog)
        .groupBy("shop_id", "reason")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date_block_num").alias("first_month"),
            F.max("date_block_num").alias("last_month"),
        )
    )


def dataset_extent(raw: DataFrame, pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Return row counts, distinct id counts and date ranges for the sales ('train') and forecast pairs ('test')."""
    undated = pairs.withColumns(
        {
            "sale_date": F.lit(None).cast("string"),
            "date_block_num": F.lit(None).cast("int"),
        }
    )
    test_summary = _summarize_coverage(undated, items).withColumn(
        "n_months", F.lit(None).cast("bigint")
    )
    return stack(
        {"train": _summarize_coverage(raw, items), "test": test_summary}, "dataset"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count and, for strings, total character count.

    Each column is scanned separately and aggregated to value counts, so `df` should be stored in a columnar format.
    """

    def profile_column(name: str, dtype: str) -> DataFrame:
        value_counts = df.groupBy(F.col(name).alias("value")).count()
        n_chars = F.zeroifnull(F.sum(F.char_length("value") * F.col("count")))
        return value_counts.agg(
            F.zeroifnull(F.sum("count")).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "n_null"
            ),
            F.count("value").alias("n_distinct"),
            (n_chars if dtype == "string" else F.lit(None).cast("bigint")).alias(
                "n_chars"
            ),
        )

    return stack(
        {name: profile_column(name, dtype) for name, dtype in df.dtypes}, "column_name"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `profile_columns` on each table, so that copies can be reconciled with their source."""
    return stack(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def summarize_shop_remapping(
    datasets: Mapping[str, DataFrame], mapping: Mapping[int, int] = DUPLICATE_SHOP_IDS
) -> DataFrame:
    """Return the source ids and remapped row count per dataset and shop after `remap_shop_ids`."""
    pair_counts = (
        stack(
            {name: df.select("shop_id", "item_id") for name, df in datasets.items()},
            "dataset",
        )
        .filter(F.isnotnull("shop_id"))
        .groupBy("dataset", "shop_id", "item_id")
        .count()
        .withColumn("source_id", F.col("shop_id"))
    )
    n_remapped = F.when(
        F.col("source_id") != F.col("shop_id"), F.col("count")
    ).otherwise(0)
    return (
        remap_shop_ids(pair_counts, mapping)
        .groupBy("dataset", "shop_id")
        .agg(
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
            F.sum("count").alias("n_rows"),
            F.sum(n_remapped).alias("moved_rows"),
            F.count_distinct("item_id").alias("n_items"),
        )
    )


def _count_missing_values(df: DataFrame, catalog: Catalog) -> DataFrame:
    df = df.join(catalog.shops, "shop_id", "left")
    row_rules = {
        name: F.isnull(name) | F.isnan(name) if dtype == "double" else F.isnull(name)
        for name, dtype in df.dtypes
    }
    item_rules = {
        name: F.isnull(name) for name in NAME_COLUMNS if name not in row_rules
    }
    missing_counts = _count_rule_matches(
        df, row_rules, partial(describe_items, catalog=catalog), item_rules
    )
    return missing_counts.withColumnsRenamed(
        {"rule": "column_name", "n_matches": "n_missing"}
    )


def _count_rule_matches(
    df: DataFrame,
    row_rules: Mapping[str, Column],
    join_item_catalog: Callable[[DataFrame], DataFrame],
    item_rules: Mapping[str, Column],
) -> DataFrame:
    """Return one row per `rule` with the total `n_rows`, its `n_matches`, and `passed` if no rows match.

    Rows are aggregated by item before `join_item_catalog` runs, which avoids shuffling individual rows.
    """
    row_rule_counts = F.struct(
        *(F.count_if(rule).alias(name) for name, rule in row_rules.items())
    )
    by_item = df.groupBy("item_id").agg(
        F.count("*").alias("n_rows"), row_rule_counts.alias("matches")
    )
    match_counts = {name: F.col("matches")[name] for name in row_rules}
    match_counts |= {
        name: F.when(rule, F.col("n_rows")) for name, rule in item_rules.items()
    }
    return (
        join_item_catalog(by_item)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(F.sum(count).alias(name) for name, count in match_counts.items()),
        )
        .fillna(0)
        .unpivot("n_rows", None, "rule", "n_matches")
        .select(
            "rule", "n_rows", "n_matches", (F.col("n_matches") == 0).alias("passed")
        )
    )


def _summarize_coverage(raw: DataFrame, items: DataFrame) -> DataFrame:
    # Pre-aggregate by item and by shop and day in one pass, so date parsing and distinct counts only see those rows.
    shop_day_key = ["shop_id", "date_block_num", "sale_date"]
    aggregated = raw.groupingSets(
        [["item_id"], shop_day_key], "item_id", *shop_day_key
    ).agg((F.grouping("item_id") * F.count("*")).alias("shop_day_rows"))
    return (
        with_parsed_day(aggregated)
        .join(items, "item_id", "left")
        .agg(
            F.zeroifnull(F.sum("shop_day_rows")).alias("n_rows"),
            F.count_distinct("shop_id").alias("n_shops"),
            F.count("item_id").alias("n_items"),
            F.count_distinct("item_category_id").alias("n_categories"),
            F.count_distinct("date_block_num").alias("n_months"),
            F.min("parsed_day").alias("first_date"),
            F.max("parsed_day").alias("last_date"),
        )
    )
