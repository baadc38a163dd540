"""DuckDB reference queries for the exploratory jobs."""

from shelfcast.plans.inputs_sql import (
    WITH_SALES,
    YEAR,
    within_iqr_bounds_sql,
    remap_shop_id_sql,
)

_CELL_MEASURES = """
    avg(item_price) AS mean_item_price, sum(units)::BIGINT AS item_cnt, avg(units) AS mean_item_cnt_day,
    count(*) AS transactions, sum(item_price * units) AS item_revenue"""
_MONTH_LABELS = (
    f"{YEAR} AS sale_year, ((date_block_num % 12 + 12) % 12)::INT AS month_index"
)
_MERGED_WITH_CITY = "(SELECT merged.*, city_name FROM merged JOIN cities ON cities.shop_id = listing_id)"

PRICE_UNITS_DESCRIBE = " UNION ALL ".join(f"""
    SELECT '{x}' AS column_name, count(*) AS n_values, avg({x}) AS mean_value, stddev_samp({x}) AS std_value,
           min({x}) AS min_value, quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median_value,
           quantile_cont({x}, 0.75) AS q3, max({x}) AS max_value
    FROM daily_sales WHERE isfinite({x})
    """ for x in ("item_price", "item_cnt_day"))

OUTLIER_BOX_STATS = f"""{WITH_SALES},
cleaned AS (
    SELECT 'raw' AS cleaning, * FROM usable
    UNION ALL
    SELECT 'threshold', * FROM usable WHERE units > 0 AND units < 1000 AND item_price > 0 AND item_price < 50000
    UNION ALL
    SELECT 'iqr', * FROM usable WHERE {within_iqr_bounds_sql("units", "usable")} AND {within_iqr_bounds_sql("item_price", "usable")}
),
measured AS (
    SELECT cleaning, 'item_price' AS measure_name, item_price AS x FROM cleaned
    UNION ALL SELECT cleaning, 'units', units FROM cleaned
),
boxes AS (
    SELECT cleaning, measure_name, count(*) AS n_values,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3
    FROM measured GROUP BY ALL
)
SELECT cleaning, measure_name, n_values, q1, median_value, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measured JOIN boxes USING (cleaning, measure_name)
)
GROUP BY ALL
"""

SHOP_PRICE_HISTOGRAM = f"""{WITH_SALES},
spans AS (
    SELECT shop_id, count(*) AS n, min(item_price) AS lo, max(item_price) AS hi,
           quantile_cont(item_price, 0.75) - quantile_cont(item_price, 0.25) AS iqr
    FROM merged GROUP BY 1
),
binning AS (
    SELECT *, if(hi = lo, 1, greatest(ceil(log2(n) + 1), if(iqr = 0, 0, ceil((hi - lo) * cbrt(n) / (2 * iqr)))))::BIGINT
        AS n_bins
    FROM spans
)
SELECT shop_id, bin_no, n_bins, lo + bin_no * (hi - lo) / n_bins AS bin_low, count(*) AS n_rows
FROM (
    SELECT *, if(hi = lo, 0, least(n_bins - 1, floor(n_bins * (item_price - lo) / (hi - lo))))::BIGINT AS bin_no
    FROM merged JOIN binning USING (shop_id)
)
GROUP BY ALL
"""

PRICE_UNITS_POINTS = f"""{WITH_SALES}
SELECT units, item_price, count(*) AS n_rows FROM usable WHERE item_price < 100000 AND units < 1000 GROUP BY ALL
"""

MONTHLY_MEANS_AND_MEDIAN = f"""{WITH_SALES}
SELECT date_block_num AS month_block, count(*) AS n_cells,
       avg(units) AS mean_units, 1.96 * stddev_samp(units) / sqrt(count(*)) AS units_band,
       avg(price) AS mean_price, 1.96 * stddev_samp(price) / sqrt(count(*)) AS price_band,
       median(price) AS median_price
FROM (SELECT date_block_num, shop_id, item_id, sum(units) AS units, avg(item_price) AS price FROM merged GROUP BY ALL)
GROUP BY 1
"""


def _safe_correlation_sql(x: str, y: str) -> str:
    return f"CASE WHEN max({x}) - min({x}) >= 1e-6 AND max({y}) - min({y}) >= 1e-6 THEN corr({x}, {y}) END"


SHOP_UNITS_REVENUE_CORR = f"""{WITH_SALES}
SELECT shop_id, count(*) AS n_days, {_safe_correlation_sql("sold", "revenue")} AS correlation
FROM (SELECT shop_id, sale_date, sum(units) AS sold, sum(item_price * units) AS revenue FROM merged GROUP BY ALL)
GROUP BY 1
"""

PAIR_PRICE_UNITS_CORR = f"""{WITH_SALES}
SELECT shop_id, item_id, count(*) AS n_days, {_safe_correlation_sql("price", "sold")} AS correlation
FROM (SELECT shop_id, item_id, sale_date, avg(item_price) AS price, avg(units) AS sold FROM merged GROUP BY ALL)
GROUP BY 1, 2
"""

RAW_PRICE_UNITS_CORR = f"""{WITH_SALES}
SELECT count(*) AS n_rows,
       CASE WHEN max(item_price) > min(item_price) AND max(units) > min(units) THEN corr(item_price, units) END
           AS correlation
FROM usable
"""

TWIN_TRANSACTIONS = f"""{WITH_SALES}
SELECT sale_date, shop_id, item_id, count(*) AS n_rows, count(DISTINCT item_price) AS n_prices,
       min(item_price) AS min_price, max(item_price) AS max_price, sum(units)::BIGINT AS units
FROM usable GROUP BY ALL HAVING count(*) > 1
"""

TWIN_SALES_ROWS = f"""{WITH_SALES}
SELECT sale_date, date_block_num, shop_id, item_id, item_price, units AS item_cnt_day
FROM usable QUALIFY count(*) OVER (PARTITION BY sale_date, shop_id, item_id) > 1
"""

TWIN_PRICE_HISTORY = f"""{WITH_SALES}
SELECT twin_date AS sale_date, shop_id, item_id, count(*) AS n_rows, count(DISTINCT u.sale_date) AS n_days,
       count(DISTINCT item_price) AS n_prices, min(item_price) AS min_price, max(item_price) AS max_price,
       min(lifetime_rows) AS lifetime_rows
FROM (SELECT sale_date AS twin_date, shop_id, item_id FROM usable GROUP BY ALL HAVING count(*) > 1)
JOIN (SELECT *, count(*) OVER (PARTITION BY shop_id, item_id) AS lifetime_rows FROM usable) u USING (shop_id, item_id)
WHERE u.sale_date BETWEEN twin_date AND twin_date + 99
GROUP BY 1, 2, 3
"""

EXPLORE_MONTHLY_TABLE = f"""{WITH_SALES}
SELECT date_block_num AS month_block, city_id, shop_id, item_id, item_category_id, {_CELL_MEASURES}, {_MONTH_LABELS}
FROM (
    SELECT *, (dense_rank() OVER (ORDER BY city_name) - 1)::INT AS city_id
    FROM {_MERGED_WITH_CITY} JOIN item_catalog USING (item_id) WHERE item_category_id IS NOT NULL
)
GROUP BY ALL
"""

SHOP_ITEM_MONTHLY_SALES = f"""{WITH_SALES}
SELECT shop_id, item_id, date_block_num AS month_block, sum(units)::BIGINT AS item_cnt, count(*) AS transactions
FROM merged GROUP BY ALL
"""

FULL_MONTH_GRID = f"""{WITH_SALES},
item_months AS (
    SELECT item_id, unnest((SELECT list(DISTINCT date_block_num) FROM merged)) AS month_block
    FROM (SELECT DISTINCT item_id FROM merged)
)
SELECT month_block, shop_id, item_id, coalesce(mean_item_price, 0) AS mean_item_price,
       coalesce(item_cnt, 0) AS item_cnt, coalesce(mean_item_cnt_day, 0) AS mean_item_cnt_day,
       coalesce(transactions, 0) AS transactions, coalesce(item_revenue, 0) AS item_revenue
FROM (SELECT *, unnest((SELECT list(DISTINCT shop_id) FROM merged)) AS shop_id FROM item_months)
LEFT JOIN (SELECT date_block_num AS month_block, shop_id, item_id, {_CELL_MEASURES} FROM merged GROUP BY ALL)
    USING (month_block, shop_id, item_id)
"""

COMPANY_MONTHLY_TOTALS = f"""{WITH_SALES}
SELECT date_block_num AS month_block, {_MONTH_LABELS},
       sum(units)::BIGINT AS item_cnt, sum(item_price * units) AS item_revenue
FROM usable GROUP BY ALL
"""


def _yearly_totals_sql(group: str, source: str, revenue: str = "") -> str:
    return f"""{WITH_SALES},
    dated AS (SELECT *, {YEAR} AS sale_year FROM {source})
    SELECT sale_year, {group}, coalesce(sum(units), 0)::BIGINT AS item_cnt, {revenue}
           count(DISTINCT (date_block_num, shop_id, item_id)) FILTER (item_id IS NOT NULL) AS n_cells,
           count(DISTINCT item_id) AS n_items
    FROM (
        SELECT {group}, unnest((SELECT list(DISTINCT sale_year) FROM dated)) AS sale_year
        FROM (SELECT DISTINCT {group} FROM dated)
    ) LEFT JOIN dated USING (sale_year, {group})
    GROUP BY 1, 2
    """


CATEGORY_YEAR_SALES = _yearly_totals_sql(
    "item_category_id",
    "merged JOIN item_catalog USING (item_id) WHERE item_category_id IS NOT NULL",
)

CITY_YEAR_SALES = _yearly_totals_sql("city_name", _MERGED_WITH_CITY)

SHOP_YEAR_SALES = _yearly_totals_sql(
    "shop_id", "merged", "coalesce(sum(item_price * units), 0) AS item_revenue,"
)

CITY_SHOP_DIRECTORY = f"""{WITH_SALES}
SELECT city_name, (rank() OVER (ORDER BY city_name) - 1)::INT AS city_id,
       list_sort(list(DISTINCT shop_id)) AS shop_ids, count(DISTINCT shop_id) AS n_shops,
       count(DISTINCT (date_block_num, shop_id, item_id)) AS n_cells
FROM {_MERGED_WITH_CITY} GROUP BY 1
"""

NEW_ITEMS_BY_MONTH = f"""{WITH_SALES}
SELECT date_block_num, count(*) FILTER (launch) AS launch_rows, count(DISTINCT item_id) FILTER (launch) AS new_items
FROM (SELECT *, sale_date = min(sale_date) OVER (PARTITION BY item_id) AS launch FROM usable)
GROUP BY 1
"""

SHOP_FIRST_SALES_BY_MONTH = f"""{WITH_SALES}
SELECT shop_id, date_block_num,
       count(*) FILTER (is_first) AS first_rows, count(DISTINCT item_id) FILTER (is_first) AS first_items
FROM (SELECT *, sale_date = min(sale_date) OVER (PARTITION BY listing_id, item_id) AS is_first FROM merged)
GROUP BY 1, 2
"""

FREQUENT_ITEMS = f"""{WITH_SALES}
SELECT item_id, count(*) AS n_rows, count(DISTINCT shop_id) AS n_shops,
       count(*) / (SELECT count(*) FROM usable) AS row_share, count(*) >= 30000 AS is_frequent
FROM merged GROUP BY 1
"""

_RANKED_ITEMS = """
    SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, item_id))::INT AS place, item_id,
           count(*) AS n_transactions, count(*) = max(count(*)) OVER (PARTITION BY shop_id) AS is_busiest
    FROM merged GROUP BY shop_id, item_id
"""

TOP_ITEMS_PER_SHOP = f"{WITH_SALES} SELECT * FROM ({_RANKED_ITEMS}) WHERE place <= 5"

SALES_WINDOW_LOOKUP = f"""{WITH_SALES}
SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY sale_date, item_price, units))::INT AS place,
       item_id, sale_date, item_price, units
FROM merged JOIN (SELECT shop_id, item_id FROM ({_RANKED_ITEMS}) WHERE place = 1) USING (shop_id, item_id)
WHERE sale_date BETWEEN DATE '2015-02-12' AND DATE '2015-02-12' + 99
"""

ITEM_SHOP_DAILY_PRICE = f"""{WITH_SALES}
SELECT *, count(*) OVER same_day AS n_shops,
       min(item_price) OVER same_day AS lowest_price, max(item_price) OVER same_day AS highest_price
FROM (SELECT item_id, sale_date, shop_id, avg(item_price) AS item_price FROM merged GROUP BY ALL)
WINDOW same_day AS (PARTITION BY item_id, sale_date)
"""

ITEM_DAILY_PRICE_SALES = f"""{WITH_SALES}
SELECT item_id, sale_date, avg(item_price) AS item_price, sum(units)::BIGINT AS item_cnt_day FROM usable GROUP BY ALL
"""

FORECAST_PAIR_COVERAGE = f"""{WITH_SALES}
SELECT pair_id, shop_id, item_id,
       CASE WHEN count(units) > 0 THEN 'seen_pair'
            WHEN item_id IN (SELECT item_id FROM usable) THEN 'new_in_shop' ELSE 'new_item' END AS history,
       count(units) AS pair_rows, max(sale_date) AS last_sale_date,
       coalesce(sum(units) FILTER (date_block_num = 33), 0)::BIGINT AS last_month_units
FROM (SELECT * REPLACE ({remap_shop_id_sql()} AS shop_id) FROM forecast_pairs) LEFT JOIN merged USING (shop_id, item_id)
GROUP BY 1, 2, 3
"""
