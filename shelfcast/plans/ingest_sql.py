"""DuckDB reference queries for the ingestion jobs."""

from shelfcast.plans.inputs_sql import WITH_SALES, remap_shop_id_sql, parse_date_sql
from shelfcast.sources.csv_folder import CSV_TABLES
from shelfcast.sources.schemas import TABLE_COLUMNS


def _column_profile_sql(table: str, column: str, kind: str) -> str:
    n_chars = f"coalesce(sum(length({column})), 0)" if kind == "string" else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(DISTINCT {column}) AS n_distinct, {n_chars}::BIGINT AS n_chars
    FROM {table}
    """


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column, dtype)
    for table in CSV_TABLES
    for column, dtype in TABLE_COLUMNS[table].items()
)

SALES_LOAD = f"""{WITH_SALES}
SELECT sale_date, date_block_num, shop_id, item_id, item_price, units AS item_cnt_day,
       item_name, item_category_id, item_category_name, shop_name
FROM listed
"""

_DESCRIBED_PAIRS = """
SELECT pair_id, shop_id, item_id, item_name, item_category_id, item_category_name, shop_name,
       NULL::DOUBLE AS item_cnt_month
FROM forecast_pairs LEFT JOIN described_items USING (item_id) LEFT JOIN shops USING (shop_id)
"""

FORECAST_PAIRS_LOAD = WITH_SALES + _DESCRIBED_PAIRS

SALES_CSV_INGEST = rf"""
WITH lines AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', '') AS text FROM sales_csv_lines
),
fields AS (SELECT *, [regexp_replace(f, '^"(.*)"$', '\1') FOR f IN string_split(text, ',')] AS f FROM lines),
typed AS (
    SELECT *, {parse_date_sql("f[1]")} AS day, try_cast(f[2] AS INT) AS block, try_cast(f[3] AS BIGINT) AS shop,
           try_cast(f[4] AS BIGINT) AS item, try_cast(f[5] AS DOUBLE) AS price,
           try_cast(split_part(f[6], '.', 1) AS BIGINT) AS units
    FROM fields
),
judged AS (
    SELECT *, coalesce(
        len(f) = 6 AND list_bool_and([regexp_full_match(x, '-?[0-9]+') FOR x IN f[2:4]])
        AND list_bool_and([regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') FOR x IN f[5:6]])
        AND day IS NOT NULL AND block IS NOT NULL AND shop IS NOT NULL AND item IS NOT NULL
        AND isfinite(price) AND units IS NOT NULL, false) AS ok
    FROM typed
)
SELECT line_id, file_name,
       CASE WHEN text IS NULL OR text = '' OR starts_with(text, 'sale_date,') THEN 'skipped'
            WHEN ok THEN 'ok' ELSE 'rejected' END AS status,
       if(ok, day, NULL) AS sale_date, if(ok, block, NULL) AS date_block_num, if(ok, shop, NULL) AS shop_id,
       if(ok, item, NULL) AS item_id, if(ok, price, NULL) AS item_price, if(ok, units, NULL) AS item_cnt_day
FROM judged
"""

NULL_AUDIT = f"""{WITH_SALES},
train AS (
    SELECT * REPLACE (if(isnan(item_price), NULL, item_price) AS item_price,
                      if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day)
    FROM daily_sales LEFT JOIN described_items USING (item_id) LEFT JOIN shops USING (shop_id)
),
counted AS (
    SELECT 'train' AS dataset, count(*) AS n_rows, count(COLUMNS(*)) FROM train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, count(*) AS n_rows, count(COLUMNS(*)) FROM ({_DESCRIBED_PAIRS})
)
SELECT dataset, column_name, n_rows, n_rows - n_present AS n_missing, n_rows = n_present AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_present)
"""

SOURCE_INTEGRITY_AUDIT = f"""{WITH_SALES},
counted AS (
    SELECT count(*) FILTER (sale_date IS NOT NULL AND day IS NULL) AS bad_date,
           count(*) FILTER (date_block_num <> date_diff('month', DATE '2013-01-01', day)) AS block_mismatch,
           count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM item_catalog)) AS unknown_item,
           count(*) FILTER (item_id IN (SELECT item_id FROM item_catalog EXCEPT SELECT item_id FROM described_items))
               AS unknown_category,
           count(shop_id) FILTER (shop_id NOT IN (SELECT shop_id FROM shops)) AS unknown_shop,
           count(*) FILTER (shop_id IN (SELECT shop_id FROM shops EXCEPT SELECT shop_id FROM places WHERE city_known))
               AS unknown_city,
           count(*) FILTER (isfinite(item_cnt_day) AND item_cnt_day <> trunc(item_cnt_day)) AS fractional_count
    FROM (SELECT *, {parse_date_sql("sale_date")} AS day FROM daily_sales)
)
SELECT rule, n_rows, n_rows = 0 AS passed FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME rule VALUE n_rows)
"""

REJECTED_SALES_BY_SHOP = f"""{WITH_SALES}
SELECT shop_id, reason, count(*) AS n_rows, min(date_block_num) AS first_month, max(date_block_num) AS last_month
FROM (
    SELECT shop_id, date_block_num, CASE
        WHEN sale_date IS NULL OR date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL
          OR item_price IS NULL OR item_cnt_day IS NULL THEN 'missing_value'
        WHEN {parse_date_sql("sale_date")} IS NULL THEN 'bad_date'
        WHEN NOT isfinite(item_price) OR try_cast(trunc(item_cnt_day) AS BIGINT) IS NULL THEN 'bad_number'
        WHEN i.item_id IS NULL THEN 'unknown_item'
        WHEN item_name IS NULL THEN 'unnamed_item'
        WHEN c.item_category_id IS NULL THEN 'unknown_category'
        WHEN item_category_name IS NULL THEN 'unnamed_category'
        WHEN shop_id NOT IN (SELECT shop_id FROM shops) THEN 'unknown_shop'
        WHEN shop_id NOT IN (SELECT shop_id FROM cities) THEN 'unnamed_shop'
    END AS reason
    FROM daily_sales LEFT JOIN item_catalog i USING (item_id) LEFT JOIN item_categories c USING (item_category_id)
)
WHERE reason IS NOT NULL
GROUP BY 1, 2
"""

DATASET_PROFILE = f"""
SELECT 'train' AS dataset, count(*) AS n_rows, count(DISTINCT shop_id) AS n_shops, count(DISTINCT item_id) AS n_items,
       count(DISTINCT item_category_id) AS n_categories, count(DISTINCT date_block_num) AS n_months,
       min({parse_date_sql("sale_date")}) AS first_date, max({parse_date_sql("sale_date")}) AS last_date
FROM daily_sales LEFT JOIN item_catalog USING (item_id)
UNION ALL
SELECT 'test', count(*), count(DISTINCT shop_id), count(DISTINCT item_id), count(DISTINCT item_category_id),
       NULL, NULL, NULL
FROM forecast_pairs LEFT JOIN item_catalog USING (item_id)
"""

SHOP_ID_MERGE = f"""
SELECT dataset, {remap_shop_id_sql("source_id")} AS shop_id, list_sort(list(DISTINCT source_id)) AS source_ids,
       count(*) AS n_rows, count(*) FILTER (source_id IN (0, 1, 11, 40)) AS moved_rows,
       count(DISTINCT item_id) AS n_items
FROM (
    SELECT 'train' AS dataset, shop_id AS source_id, item_id FROM daily_sales
    UNION ALL SELECT 'test', shop_id, item_id FROM forecast_pairs
)
WHERE source_id IS NOT NULL
GROUP BY 1, 2
"""
