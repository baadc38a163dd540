"""DuckDB reference queries for the daily preparation jobs."""

from shelfcast.plans.inputs_sql import WITH_SALES, within_iqr_bounds_sql

_WITH_DAYS = f"""{WITH_SALES},
days AS (
    SELECT sale_date, shop_id, item_id, min(date_block_num) AS date_block_num, item_category_id,
           avg(item_price) AS item_price, sum(units)::BIGINT AS item_cnt_day
    FROM listed GROUP BY ALL
),
clean AS (SELECT * FROM days WHERE item_cnt_day > 0 AND item_cnt_day < 1000 AND item_price > 0 AND item_price < 50000)
"""

DAILY_CLEAN_THRESHOLD = f"{_WITH_DAYS} SELECT * FROM clean"

DAILY_CLEAN_IQR = f"""{_WITH_DAYS}
SELECT * FROM days WHERE {within_iqr_bounds_sql("item_cnt_day", "days")} AND {within_iqr_bounds_sql("item_price", "days")}
"""

DAILY_CALENDAR_FEATURES = f"""{WITH_SALES}
SELECT d AS sale_date, shop_id, item_id, units, dayofyear(d)::INT AS day_of_year, day(d)::INT AS day_of_month,
       day(last_day(d))::INT AS days_in_month, isodow(d)::INT AS day_of_week, weekofyear(d)::INT AS week_of_year,
       month(d)::INT AS month_of_year, (isodow(d) = 1)::INT AS is_week_start, (isodow(d) = 7)::INT AS is_week_end,
       (month(d - 1) <> month(d))::INT AS is_month_start, (month(d + 1) <> month(d))::INT AS is_month_end,
       (year(d - 1) <> year(d))::INT AS is_year_start, (year(d + 1) <> year(d))::INT AS is_year_end,
       (isodow(d) <= 5)::INT AS is_business_day, (d IN (SELECT holiday_date FROM holiday_dates))::INT AS is_holiday
FROM (SELECT sale_date AS d, shop_id, item_id, sum(units)::BIGINT AS units FROM usable GROUP BY ALL)
"""

DAILY_NOVELTY_FLAGS = f"""{WITH_SALES}
SELECT *, (sale_date = min(sale_date) OVER (PARTITION BY item_id))::INT AS is_new_item,
       (sale_date = min(sale_date) OVER (PARTITION BY shop_id, item_id))::INT AS is_first_shop_transaction
FROM (SELECT sale_date, shop_id, item_id, count(*) AS n_rows FROM usable GROUP BY ALL)
"""

_DAY_LAGS = (1, 2, 4, 6)
_LAG_COLUMNS = ", ".join(
    f"coalesce(back_{k}.{column}, 0) AS {column}_lag_{k}"
    for column in ("item_cnt_day", "shop_category_cnt_day")
    for k in _DAY_LAGS
)
_LAG_JOINS = " ".join(
    f"LEFT JOIN averaged back_{k} ON back_{k}.shop_id = today.shop_id AND back_{k}.item_id = today.item_id "
    f"AND back_{k}.sale_date = today.sale_date - {k}"
    for k in _DAY_LAGS
)

_WITH_FEATURES = f"""{_WITH_DAYS},
averaged AS (
    SELECT clean.*, city_name, (dense_rank() OVER (ORDER BY city_name) - 1)::INT AS city_id,
           city_coord_1, city_coord_2, country_part, item_price * item_cnt_day AS item_revenue_day,
           avg(item_cnt_day) OVER company AS company_category_cnt_day,
           avg(item_price) OVER company AS company_category_item_price,
           avg(item_cnt_day) OVER city AS city_category_cnt_day, avg(item_price) OVER city AS city_category_item_price,
           avg(item_cnt_day) OVER shop AS shop_category_cnt_day, avg(item_price) OVER shop AS shop_category_item_price
    FROM clean JOIN places USING (shop_id)
    WINDOW company AS (PARTITION BY sale_date, item_category_id),
           city AS (PARTITION BY sale_date, item_category_id, city_name),
           shop AS (PARTITION BY sale_date, item_category_id, shop_id)
),
features AS (SELECT today.*, {_LAG_COLUMNS} FROM averaged today {_LAG_JOINS})
"""

DAILY_FEATURE_TABLE = f"{_WITH_FEATURES} SELECT * FROM features"

DAILY_DATASET_SPLITS = f"""{_WITH_FEATURES}
SELECT CASE date_block_num WHEN 33 THEN 'test' WHEN 32 THEN 'validation' ELSE 'train' END AS split,
       count(*) AS n_rows, count(DISTINCT shop_id) AS n_shops, count(DISTINCT item_id) AS n_items,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       sum(item_cnt_day)::BIGINT AS label_sum, sum(item_cnt_day_lag_1)::BIGINT AS lag_1_sum
FROM features WHERE sale_date >= DATE '2013-01-07' AND date_block_num <= 33
GROUP BY 1
"""
