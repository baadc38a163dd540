"""DuckDB reference queries for the monthly preparation jobs."""

from shelfcast.plans.inputs_sql import WITH_GRID, WITH_SALES

_MONTH_START = "(DATE '2013-01-01' + to_months(date_block_num))::DATE"

MONTHLY_CLEAN = f"""{WITH_GRID}
SELECT sale_date, shop_id, item_id, date_block_num, item_category_id, item_price,
       units AS item_cnt_day, item_price * units AS item_revenue_day
FROM kept
"""

MONTHLY_GRID = f"""{WITH_GRID}
SELECT date_block_num, shop_id, item_id, {_MONTH_START} AS month_start,
       item_category_id, item_price, item_sales, item_revenue
FROM grid
"""

MONTH_CALENDAR_FEATURES = f"""
SELECT date_block_num, month_start, month(month_start)::INT AS month_of_year,
       avg((isodow(day) <= 5)::INT) AS business_days_percentage,
       avg((holiday_date IS NOT NULL)::INT) AS holidays_percentage
FROM (
    SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT date_block_num, {_MONTH_START} AS month_start FROM daily_sales)
) LEFT JOIN holiday_dates ON holiday_date = day
GROUP BY ALL
"""

SHOP_CITY_FEATURES = f"""{WITH_SALES}
SELECT shop_id, city_name, (dense_rank() OVER (ORDER BY city_name) - 1)::INT AS city_id,
       city_coord_1, city_coord_2, country_part, city_known, n_rows
FROM places JOIN (SELECT shop_id, count(*) AS n_rows FROM daily_sales GROUP BY 1) USING (shop_id)
"""

GRID_NOVELTY_FLAGS = f"""{WITH_GRID}
SELECT date_block_num, shop_id, item_id, item_sales, is_new_item, is_first_shop_transaction FROM history
"""

_PEERS = {"company": "", "city": ", city_name", "shop": ", shop_id"}
_AVERAGES = ", ".join(
    f"""trunc(avg(item_sales) OVER (PARTITION BY date_block_num, item_category_id{partition_suffix}))::BIGINT
            AS category_{level}_average_item_sales,
        avg(item_price) OVER (PARTITION BY date_block_num, item_category_id{partition_suffix})
            AS category_{level}_average_item_price"""
    for level, partition_suffix in _PEERS.items()
)
_LONGEST_LAGS = {
    "item_sales": 3,
    "category_company_average_item_sales": 3,
    "category_city_average_item_sales": 3,
    "category_shop_average_item_sales": 3,
    "category_company_average_item_price": 2,
    "category_city_average_item_price": 1,
    "category_shop_average_item_price": 2,
    "item_revenue": 1,
}
_LAG_COLUMNS = ", ".join(
    f"coalesce(back_{lag}.{column}, 0) AS {column}_lag_{lag}"
    for column, max_lag in _LONGEST_LAGS.items()
    for lag in range(1, max_lag + 1)
)
_LAG_JOINS = " ".join(
    f"LEFT JOIN averaged back_{lag} ON back_{lag}.shop_id = g.shop_id AND back_{lag}.item_id = g.item_id "
    f"AND back_{lag}.date_block_num = g.date_block_num - {lag}"
    for lag in (1, 2, 3)
)
_WITH_LAGS = f"""{WITH_GRID},
averaged AS (SELECT *, {_AVERAGES} FROM grid),
lagged AS (SELECT g.date_block_num, g.shop_id, g.item_id, {_LAG_COLUMNS} FROM grid g {_LAG_JOINS})"""

GRID_CATEGORY_AVERAGES = f"{WITH_GRID} SELECT date_block_num, shop_id, item_id, item_category_id, {_AVERAGES} FROM grid"

GRID_LAG_FEATURES = f"{_WITH_LAGS} SELECT * FROM lagged"

GRID_SPARSE_ONE_HOT = f"""{WITH_GRID}
SELECT date_block_num, shop_id, item_id, dense_rank() OVER (ORDER BY item_id) - 1 AS item_slot,
       n_items + dense_rank() OVER (ORDER BY item_category_id) - 1 AS category_slot,
       n_items + n_categories + dense_rank() OVER (ORDER BY shop_id) - 1 AS shop_slot,
       n_items + n_categories + n_shops AS n_slots
FROM (
    SELECT *, count(DISTINCT item_id) OVER () AS n_items, count(DISTINCT item_category_id) OVER () AS n_categories,
           count(DISTINCT shop_id) OVER () AS n_shops
    FROM grid
)
"""

_INDICATORS = ", ".join(
    f"({column} = {value})::INT AS {prefix}_{value}"
    for prefix, column, values in (
        ("country_part", "country_part", range(5)),
        ("month", "month_of_year", range(1, 13)),
        ("is_new_item", "is_new_item", range(2)),
        ("is_first_shop_transaction", "is_first_shop_transaction", range(2)),
    )
    for value in values
)

WITH_FEATURES = f"""{_WITH_LAGS},
features AS (
    SELECT date_block_num, shop_id, item_id, item_sales, item_category_id, item_price,
           business_days_percentage, holidays_percentage, city_id, city_coord_1, city_coord_2,
           category_company_average_item_price, category_city_average_item_price, category_shop_average_item_price,
           lagged.* EXCLUDE (date_block_num, shop_id, item_id), {_INDICATORS}
    FROM (SELECT *, (dense_rank() OVER (ORDER BY city_name) - 1)::INT AS city_id FROM history)
    JOIN (SELECT date_block_num, shop_id, item_id, COLUMNS('^category_') FROM averaged)
        USING (date_block_num, shop_id, item_id)
    JOIN lagged USING (date_block_num, shop_id, item_id)
    JOIN ({MONTH_CALENDAR_FEATURES}) USING (date_block_num)
    JOIN places USING (shop_id)
    WHERE date_block_num >= 3
)"""

MONTHLY_FEATURE_TABLE = f"{WITH_FEATURES} SELECT * FROM features"
