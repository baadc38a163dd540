"""DuckDB reference queries that fully recompute the update jobs' results from the source tables."""

from shelfcast.plans.inputs_sql import WITH_GRID, valid_rows_sql

_WITH_MERGE = f"""
WITH days_before AS (
    SELECT sale_date, shop_id, item_id, min(date_block_num) AS date_block_num,
           avg(item_price) AS item_price, sum(units)::BIGINT AS item_cnt_day
    FROM ({valid_rows_sql("daily_sales")}) GROUP BY ALL
),
winners AS (
    SELECT * FROM ({valid_rows_sql("sales_feed")})
    QUALIFY row_number() OVER (PARTITION BY sale_date, shop_id, item_id ORDER BY received_at DESC, record_id DESC) = 1
),
days_after AS (
    SELECT sale_date, shop_id, item_id, coalesce(w.date_block_num, d.date_block_num) AS date_block_num,
           coalesce(w.item_price, d.item_price) AS item_price, coalesce(w.units, d.item_cnt_day) AS item_cnt_day,
           CASE WHEN record_id IS NULL THEN 'kept' WHEN d.item_price IS NULL THEN 'inserted' ELSE 'updated' END
               AS origin,
           record_id
    FROM days_before d FULL JOIN winners w USING (sale_date, shop_id, item_id)
)"""

DAILY_SALES_UPSERT = f"{_WITH_MERGE} SELECT * FROM days_after"

MONTHLY_SALES_REFRESH = f"""{_WITH_MERGE}
SELECT date_block_num, shop_id, item_id, old_units, new_units, old_revenue, new_revenue
FROM (
    SELECT date_block_num, shop_id, item_id,
           sum(item_cnt_day)::BIGINT AS old_units, sum(item_price * item_cnt_day) AS old_revenue
    FROM days_before GROUP BY ALL
) FULL JOIN (
    SELECT date_block_num, shop_id, item_id,
           sum(item_cnt_day)::BIGINT AS new_units, sum(item_price * item_cnt_day) AS new_revenue
    FROM days_after GROUP BY ALL
) USING (date_block_num, shop_id, item_id)
WHERE old_units IS DISTINCT FROM new_units
"""

GRID_MONTH_APPEND = f"""{WITH_GRID}
SELECT date_block_num, shop_id, item_id, item_sales, item_sales_lag_1, item_sales_lag_2, item_sales_lag_3,
       is_new_item, is_first_shop_transaction
FROM history WHERE date_block_num = (SELECT max(date_block_num) FROM grid)
"""
