"""DuckDB reference queries for the time-series jobs that have a closed-form result."""

from shelfcast.plans.inputs_sql import WITH_SALES

SHOP_DAILY_SERIES = f"""{WITH_SALES}
SELECT shop_id, sale_date, sum(units)::BIGINT AS units, sum(item_price * units) AS revenue FROM merged GROUP BY ALL
"""


def _autocorrelation_sql(keys: str, min_days: int, max_lag: str) -> str:
    return f"""{WITH_SALES},
    centred AS (
        SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY sale_date) AS t, count(*) OVER series AS n,
               x - avg(x) OVER series AS deviation
        FROM (SELECT {keys}, sale_date, sum(units) AS x FROM merged GROUP BY ALL)
        WINDOW series AS (PARTITION BY {keys})
        QUALIFY n >= {min_days} AND min(x) OVER series < max(x) OVER series
    ),
    products AS (
        SELECT {keys}, (b.t - a.t)::INT AS lag_days, n::INT AS n_days, sum(a.deviation * b.deviation) AS product
        FROM centred a JOIN centred b USING ({keys}, n)
        WHERE b.t - a.t BETWEEN 0 AND {max_lag}
        GROUP BY ALL
    )
    SELECT *, if(lag_days = 0, 0, 1.959964 * sqrt((1 + 2 * sum(if(lag_days = 0, 0, acf * acf)) OVER earlier) / n_days))
        AS band
    FROM (
        SELECT * EXCLUDE (product), product / first(product) OVER (PARTITION BY {keys} ORDER BY lag_days) AS acf
        FROM products
    )
    WINDOW earlier AS (PARTITION BY {keys} ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """


SHOP_ACF = _autocorrelation_sql("shop_id", 2, "n - 1")

PAIR_ACF = _autocorrelation_sql("shop_id, item_id", 30, "30 * (n // 30)")


def _ewm_statistic_sql(measure: str, statistic: str, span: int) -> str:
    weight = f"pow(1 - 2 / {span + 1}, today.t - past.t)"
    offset = f"(past.{measure} - today.{measure})::DOUBLE"
    mean_offset = f"sum({weight} * {offset}) / sum({weight})"
    if statistic == "ema":
        return f"min(today.{measure}) + {mean_offset} AS {measure}_ema_{span}"
    variance = f"greatest(sum({weight} * {offset} ** 2) / sum({weight}) - ({mean_offset}) ** 2, 0)"
    bias_correction = (
        f"sum({weight}) ** 2 / nullif(sum({weight}) ** 2 - sum({weight} ** 2), 0)"
    )
    return f"sqrt({variance} * {bias_correction}) AS {measure}_std_{span}"


_WEIGHTED_COLUMNS = ", ".join(
    _ewm_statistic_sql(measure, statistic, span)
    for measure in ("units", "revenue")
    for statistic in ("ema", "std")
    for span in (14, 30)
)

SHOP_MOVING_AVERAGES = f"""{WITH_SALES},
days AS (
    SELECT shop_id, sale_date, sum(units)::BIGINT AS units, sum(item_price * units) AS revenue,
           row_number() OVER (PARTITION BY shop_id ORDER BY sale_date) AS t
    FROM merged GROUP BY 1, 2
)
SELECT *
FROM (
    SELECT shop_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM days GROUP BY 1
) LEFT JOIN (
    SELECT shop_id, today.sale_date, today.units, today.revenue, {_WEIGHTED_COLUMNS}
    FROM days today JOIN days past USING (shop_id) WHERE past.t <= today.t
    GROUP BY 1, 2, 3, 4
) USING (shop_id, sale_date)
"""
