"""Source table schemas and the key columns shared by all jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfcast.errors import DataError

SALES_COLUMNS = {
    "sale_date": "string",
    "date_block_num": "int",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "double",
}

TABLE_COLUMNS = {
    "daily_sales": SALES_COLUMNS,
    "sales_feed": {
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
        **SALES_COLUMNS,
    },
    "sales_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "item_catalog": {
        "item_id": "bigint",
        "item_name": "string",
        "item_category_id": "bigint",
    },
    "item_categories": {"item_category_id": "bigint", "item_category_name": "string"},
    "shops": {"shop_id": "bigint", "shop_name": "string"},
    "forecast_pairs": {"pair_id": "bigint", "shop_id": "bigint", "item_id": "bigint"},
    "city_coords": {
        "city_name": "string",
        "city_coord_1": "double",
        "city_coord_2": "double",
        "country_part": "int",
    },
    "holiday_dates": {"holiday_date": "date", "holiday_name": "string"},
}

SHOP_KEY = ("shop_id",)
PAIR_KEY = ("shop_id", "item_id")
DAY_KEY = ("sale_date", *PAIR_KEY)
MONTH_KEY = ("date_block_num", *PAIR_KEY)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, table_name: str) -> None:
    """Raise `DataError` if any column of the source table is missing from `df` or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in TABLE_COLUMNS[table_name].items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise DataError(f"Table {table_name}: {'; '.join(mismatches)}")
