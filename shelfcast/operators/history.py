"""Historical features: calendar-based lags and first-occurrence flags.

The input has one row per period, shop and item, so window size is bounded by the number of periods
and shops. All windows sort by item, shop and period, so they share one shuffle and one sort.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError

MONTH = "date_block_num"
DAY = "sale_date"
# Optional column that is constant within a shop-item pair. Data partitioned by it needs no shuffle to compute lags.
PAIR_GROUP = "pair_group"

# Up to this distance, checking each preceding row with `lag` is cheaper than a window frame, which copies rows.
_MAX_ROWS_BACK = 3


@dataclass(frozen=True)
class Lag:
    """A lag feature: the value of `column` for the same shop and item exactly `distance` periods earlier."""

    column: str
    distance: int
    fill_value: float = 0

    def __post_init__(self):
        if not isinstance(self.distance, int) or self.distance < 1:
            raise ConfigurationError(
                f"A lag of {self.column} must be a positive whole number, not {self.distance!r}"
            )
        if not isinstance(self.fill_value, int | float):
            raise ConfigurationError(
                f"The fill value of {self.column} must be a number, not {self.fill_value!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.column}_lag_{self.distance}"


# The grid's base lag features, and the first month in which all of them are available.
WARM_UP_MONTHS = 3
SALES_LAGS = tuple(
    Lag("item_sales", distance) for distance in range(1, WARM_UP_MONTHS + 1)
)


def pair_window(period: Column | str, extra_keys: Iterable[str] = ()) -> WindowSpec:
    """Return a window partitioned by item, shop and any `extra_keys`, ordered by `period`."""
    # Put the highest-cardinality column first so the sort prefix resolves most comparisons without reading the rows.
    return Window.partitionBy("item_id", "shop_id", *extra_keys).orderBy(period)


def add_lags(df: DataFrame, period: str, lags: Iterable[Lag]) -> DataFrame:
    """Add all lag columns in one sorted pass. A missing period yields the fill value, never an older row's value."""
    dtypes, lags = dict(df.dtypes), list(lags)
    time_index = F.unix_date(period) if dtypes[period] == "date" else F.col(period)
    window = pair_window(time_index, dtypes.keys() & {PAIR_GROUP})

    temp_columns = {}
    if all(lag.distance <= _MAX_ROWS_BACK for lag in lags):
        for column, offset in sorted(
            {(lag.column, offset + 1) for lag in lags for offset in range(lag.distance)}
        ):
            temp_columns[f"_gap_{offset}"] = time_index.cast("bigint") - F.lag(
                time_index, offset
            ).over(window)
            temp_columns[f"_back_{offset}_{column}"] = F.lag(column, offset).over(
                window
            )

    @cache
    def get_lag_window(distance: int) -> WindowSpec:
        return window.rangeBetween(-distance, -distance)

    def build_lag_column(lag: Lag) -> Column:
        if temp_columns:
            offsets = range(lag.distance, 0, -1)
            candidates = [
                F.when(
                    F.col(f"_gap_{i}") == lag.distance, F.col(f"_back_{i}_{lag.column}")
                )
                for i in offsets
            ]
        else:
            candidates = [F.last(lag.column).over(get_lag_window(lag.distance))]
        return F.coalesce(*candidates, F.lit(lag.fill_value).cast(dtypes[lag.column]))

    return (
        df.withColumns(temp_columns)
        .withColumns({lag.name: build_lag_column(lag) for lag in lags})
        .drop(*temp_columns)
    )


def flag_new_items(df: DataFrame, period: str) -> DataFrame:
    """Add `is_new_item`: 1 in the item's earliest period in any shop, else 0."""
    item_window = (
        Window.partitionBy("item_id")
        .orderBy("shop_id", period)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumn(
        "is_new_item", (F.col(period) == F.min(period).over(item_window)).cast("int")
    )


def flag_first_shop_sales(df: DataFrame, period: str) -> DataFrame:
    """Add `is_first_shop_transaction`: 1 in the item's earliest period in the row's shop, else 0."""
    return df.withColumn(
        "is_first_shop_transaction",
        (F.rank().over(pair_window(period)) == 1).cast("int"),
    )
