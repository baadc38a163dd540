"""DuckDB reference queries for the feature scaling jobs."""

from shelfcast.plans.monthly_sql import WITH_FEATURES

_WITH_SPLITS = f"""{WITH_FEATURES},
splits AS (
    SELECT CASE date_block_num WHEN 33 THEN 'test' WHEN 32 THEN 'validation' ELSE 'train' END AS split, *
    FROM features WHERE date_block_num <= 33
)"""
_EACH_FEATURE = "COLUMNS(* EXCLUDE (split, date_block_num, item_sales))"
_LOW, _HIGH = (
    f"{agg_func}({_EACH_FEATURE}) FILTER (split = 'train') OVER ()"
    for agg_func in ("min", "max")
)

SCALED_SPLITS = rf"""{_WITH_SPLITS}
SELECT split, date_block_num, shop_id, item_id, item_sales,
       ({_EACH_FEATURE} - {_LOW}) / coalesce(nullif({_HIGH} - {_LOW}, 0), 1) AS "\0_scaled"
FROM splits
"""

SCALER_ROUND_TRIP = f"""{_WITH_SPLITS},
long AS (
    UNPIVOT (SELECT split, {_EACH_FEATURE}::DOUBLE FROM splits) ON COLUMNS(* EXCLUDE split) INTO NAME feature VALUE x
),
ranges AS (SELECT feature, min(x) AS train_min, max(x) AS train_max FROM long WHERE split = 'train' GROUP BY 1)
SELECT split, feature, train_min, train_max, min(x) AS restored_min, max(x) AS restored_max, avg(x) AS restored_mean,
       count(*) FILTER (x < train_min - 1e-6 OR x > train_max + 1e-6) AS n_outside
FROM long JOIN ranges USING (feature)
GROUP BY ALL
"""
