"""Batch equivalents of the streaming jobs in DuckDB SQL."""

from shelfcast.plans.inputs_sql import WITH_SALES, valid_rows_sql

STREAM_SALES_LOAD = f"""{WITH_SALES}
SELECT sale_date, date_block_num, shop_id, item_id, item_price, units AS item_cnt_day,
       item_category_id, city_name, item_price * units AS item_revenue_day
FROM listed
"""

STREAM_MONTHLY_SALES = f"""{WITH_SALES}
SELECT date_block_num, shop_id, item_id, sum(units)::BIGINT AS item_sales, sum(item_price * units) AS item_revenue,
       avg(item_price) AS item_price, count(*) AS transactions
FROM usable WHERE units > 0 AND units < 1000
GROUP BY ALL
"""

STREAM_FIRST_SALES = f"""{WITH_SALES}
SELECT shop_id, item_id, first_date, sum(units)::BIGINT AS first_day_units,
       item_first_date, first_date = item_first_date AS is_launch_shop
FROM (
    SELECT *, min(sale_date) OVER (PARTITION BY shop_id, item_id) AS first_date,
           min(sale_date) OVER (PARTITION BY item_id) AS item_first_date
    FROM usable
)
WHERE sale_date = first_date
GROUP BY ALL
"""

STREAM_SHOP_MOVING_AVERAGE = f"""{WITH_SALES}
SELECT shop_id, max(sale_date) AS last_date, arg_max(sold, sale_date)::BIGINT AS last_units, count(*) AS n_days,
       sum(sold * pow(13 / 15, age)) / sum(pow(13 / 15, age)) AS units_ema_14,
       sum(sold * pow(29 / 31, age)) / sum(pow(29 / 31, age)) AS units_ema_30
FROM (
    SELECT shop_id, sale_date, sum(units) AS sold,
           row_number() OVER (PARTITION BY shop_id ORDER BY sale_date DESC) - 1 AS age
    FROM merged GROUP BY 1, 2
)
GROUP BY 1
"""

STREAM_FEED_UPSERT = f"""
SELECT sale_date, shop_id, item_id, record_id, date_block_num, item_price, units AS item_cnt_day,
       (received_at::DATE - sale_date)::INT AS days_late,
       count(DISTINCT record_id) OVER (PARTITION BY sale_date, shop_id, item_id) AS n_versions
FROM ({valid_rows_sql("sales_feed")})
QUALIFY row_number() OVER (PARTITION BY sale_date, shop_id, item_id ORDER BY received_at DESC, record_id DESC) = 1
"""
