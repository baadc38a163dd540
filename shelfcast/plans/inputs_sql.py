"""Shared CTEs for the DuckDB reference queries that tests compare job outputs against.

The queries define each job's expected output and favour readability over scalability.
"""

_WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

YEAR = "(2013 + floor(date_block_num / 12))::INT"


def parse_date_sql(expr: str) -> str:
    format_check = rf"regexp_full_match({expr}, '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}') AND {expr} NOT LIKE '%0000'"
    return f"CASE WHEN {format_check} THEN try_strptime({expr}, '%d.%m.%Y')::DATE END"


def remap_shop_id_sql(column: str = "shop_id") -> str:
    return f"CASE {column} WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 11 THEN 10 WHEN 40 THEN 39 ELSE {column} END"


def within_iqr_bounds_sql(column: str, table: str) -> str:
    q1, q3 = (
        f"quantile_cont({column}::DOUBLE, {quantile})" for quantile in (0.25, 0.75)
    )
    lower_bound = f"{q1} - 1.5 * ({q3} - {q1})"
    upper_bound = f"{q3} + 1.5 * ({q3} - {q1})"
    return f"{column} BETWEEN (SELECT {lower_bound} FROM {table}) AND (SELECT {upper_bound} FROM {table})"


def valid_rows_sql(table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({parse_date_sql("sale_date")} AS sale_date), try_cast(trunc(item_cnt_day) AS BIGINT) AS units
        FROM {table}
    )
    WHERE sale_date IS NOT NULL AND date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
      AND isfinite(item_price) AND units IS NOT NULL
"""


WITH_SALES = f"""
WITH usable AS ({valid_rows_sql("daily_sales")}),
merged AS (SELECT * REPLACE ({remap_shop_id_sql()} AS shop_id), shop_id AS listing_id FROM usable),
cities AS (
    SELECT shop_id, shop_name, ltrim(lower(word), '!') AS city_name
    FROM (SELECT *, regexp_extract(shop_name, '[^{_WHITE_SPACE}]+') AS word FROM shops)
    WHERE word <> ''
),
places AS (
    SELECT shop_id, city_name, coalesce(city_coord_1, 0) AS city_coord_1, coalesce(city_coord_2, 0) AS city_coord_2,
           coalesce(c.country_part, 0) AS country_part, c.country_part IS NOT NULL AS city_known
    FROM cities LEFT JOIN city_coords c USING (city_name)
),
described_items AS (SELECT * FROM item_catalog JOIN item_categories USING (item_category_id)),
listed AS (
    SELECT * FROM usable JOIN described_items USING (item_id) JOIN cities USING (shop_id)
    WHERE item_name IS NOT NULL AND item_category_name IS NOT NULL
)"""

WITH_GRID = f"""{WITH_SALES},
plausible AS (SELECT * FROM listed WHERE units > 0 AND units < 1000),
kept AS (SELECT * FROM plausible WHERE {within_iqr_bounds_sql("item_price", "plausible")}),
grid AS (
    SELECT date_block_num, shop_id, item_id, item_category_id, city_name, coalesce(price, 0) AS item_price,
           coalesce(sold, 0)::BIGINT AS item_sales, coalesce(revenue, 0) AS item_revenue
    FROM (SELECT DISTINCT date_block_num, shop_id, city_name FROM kept)
    JOIN (SELECT DISTINCT date_block_num, item_id, item_category_id FROM kept) USING (date_block_num)
    LEFT JOIN (
        SELECT date_block_num, shop_id, item_id,
               avg(item_price) AS price, sum(units) AS sold, sum(item_price * units) AS revenue
        FROM kept GROUP BY ALL
    ) USING (date_block_num, shop_id, item_id)
),
history AS (
    SELECT g.*, coalesce(a.item_sales, 0) AS item_sales_lag_1, coalesce(b.item_sales, 0) AS item_sales_lag_2,
           coalesce(c.item_sales, 0) AS item_sales_lag_3,
           (g.date_block_num = min(g.date_block_num) OVER (PARTITION BY g.item_id))::INT AS is_new_item,
           (g.date_block_num = min(g.date_block_num) OVER (PARTITION BY g.shop_id, g.item_id))::INT
               AS is_first_shop_transaction
    FROM grid g
    LEFT JOIN grid a ON a.shop_id = g.shop_id AND a.item_id = g.item_id AND a.date_block_num = g.date_block_num - 1
    LEFT JOIN grid b ON b.shop_id = g.shop_id AND b.item_id = g.item_id AND b.date_block_num = g.date_block_num - 2
    LEFT JOIN grid c ON c.shop_id = g.shop_id AND c.item_id = g.item_id AND c.date_block_num = g.date_block_num - 3
)"""
