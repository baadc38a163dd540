"""DuckDB reference queries for the baseline forecasting jobs."""

from shelfcast.plans.inputs_sql import WITH_GRID

PERSISTENCE_METRICS = f"""{WITH_GRID}
SELECT CASE date_block_num WHEN 33 THEN 'test' WHEN 32 THEN 'validation' ELSE 'train' END AS split,
       count(*) AS n_rows, avg((item_sales - item_sales_lag_1) ** 2) AS mse, sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(item_sales), 0) AS r2
FROM history WHERE date_block_num BETWEEN 3 AND 33
GROUP BY 1
"""

FORECAST_ERROR_BY_SEGMENT = f"""{WITH_GRID}
SELECT segment_type, segment_id, count(*) AS n_rows, sum(item_sales)::BIGINT AS actual_units,
       sum(item_sales_lag_1)::BIGINT AS predicted_units, sqrt(avg((item_sales - item_sales_lag_1) ** 2)) AS rmse
FROM (
    SELECT 'shop' AS segment_type, shop_id AS segment_id, * FROM history
    UNION ALL SELECT 'category', item_category_id, * FROM history
    UNION ALL SELECT 'new_item', is_new_item, * FROM history
)
WHERE date_block_num = 33
GROUP BY 1, 2
"""
