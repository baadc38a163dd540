"""Feature table at (month, shop, item) grain, used to train the demand models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.features.base import (
    CategoryAverages,
    City,
    Feature,
    FeatureInputs,
    FirstShopTransaction,
    LagFeature,
    NewItem,
    apply_features,
    resolve_output_columns,
    describe_features,
    parse_features,
)
from shelfcast.operators.calendar import build_month_calendar
from shelfcast.operators.encoding import MAX_INDICATOR_COLUMNS, one_hot_columns
from shelfcast.operators.history import Lag
from shelfcast.operators.peers import LEVEL_KEYS, PeerAverage
from shelfcast.sources.schemas import MONTH_KEY
from shelfcast.sources.staging import collect_distinct_values, prepare_lookup_table

LABEL = "item_sales"
BASE_COLUMNS = (*MONTH_KEY, LABEL, "item_category_id", "item_price")

# These columns are one-hot encoded with fixed levels; other columns use the distinct values in the data.
KNOWN_LEVELS = {
    "country_part": range(5),
    "month": range(1, 13),
    "is_new_item": range(2),
    "is_first_shop_transaction": range(2),
}


class MonthCalendar(Feature):
    """Add the month of the year and its proportions of business days and holidays."""

    name = "time"
    adds = ("month", "business_days_percentage", "holidays_percentage")

    def apply(self, df, inputs):
        calendar_df = build_month_calendar(
            inputs.trading, inputs.table("holiday_dates")
        )
        lookup_df = prepare_lookup_table(
            calendar_df.withColumnRenamed("month_of_year", "month")
        )
        return df.join(lookup_df, "date_block_num").select(*df.columns, *self.adds)


class MonthRevenue(Feature):
    """Include monthly revenue in the output. The grid already has the column, so `apply` is a no-op."""

    name = "revenue"
    adds = ("item_revenue",)

    def apply(self, df, inputs):
        return df


class MonthCategoryAverages(CategoryAverages):
    """Add monthly category averages, including zero-sales rows. Mean unit sales are truncated to an integer."""

    def averages_at(self, level):
        yield PeerAverage(
            f"category_{level}_average_item_sales", "item_sales", level, whole=True
        )
        yield PeerAverage(f"category_{level}_average_item_price", "item_price", level)


class MonthLags(LagFeature):
    """Add monthly lags. Each keyword argument maps a column to {"lags": [months, ...], "fill_value": number}."""

    name = "lags"

    def __init__(self, **columns: Mapping):
        self.columns = {
            column: {
                "lags": list(lag_config["lags"]),
                "fill_value": lag_config.get("fill_value", 0),
            }
            for column, lag_config in columns.items()
        }
        super().__init__(
            Lag(column, offset, lag_config["fill_value"])
            for column, lag_config in self.columns.items()
            for offset in lag_config["lags"]
        )

    def parameters(self):
        return self.columns


MONTHLY_FEATURES = (
    MonthCalendar,
    MonthRevenue,
    City,
    NewItem,
    FirstShopTransaction,
    MonthCategoryAverages,
    MonthLags,
)

# The 18 default monthly lag features.
STANDARD_LAGS = {
    "item_sales": {"lags": [1, 2, 3]},
    "category_company_average_item_sales": {"lags": [1, 2, 3]},
    "category_city_average_item_sales": {"lags": [1, 2, 3]},
    "category_shop_average_item_sales": {"lags": [1, 2, 3]},
    "category_company_average_item_price": {"lags": [1, 2]},
    "category_city_average_item_price": {"lags": [1]},
    "category_shop_average_item_price": {"lags": [1, 2]},
    "item_revenue": {"lags": [1]},
}

# Columns that are only known after month end. The first group leaks the label directly.
SAME_MONTH_SALES = (
    "item_revenue",
    *(f"category_{level}_average_item_sales" for level in LEVEL_KEYS),
)
SAME_MONTH_PRICES = (
    "item_price",
    *(f"category_{level}_average_item_price" for level in LEVEL_KEYS),
)


@dataclass(frozen=True)
class MonthlyTableConfig:
    """Ordered features and post-processing settings for the monthly table.

    `categorical` columns are one-hot encoded and `drop_columns` are excluded; both may list
    columns that the features don't produce. `drop_warm_up` removes the initial months that
    lack enough history for the longest lag.
    """

    features: Sequence[Feature] = (
        MonthCalendar(),
        MonthRevenue(),
        City(),
        NewItem(),
        FirstShopTransaction(),
        MonthCategoryAverages(),
        MonthLags(**STANDARD_LAGS),
    )
    categorical: Sequence[str] = tuple(KNOWN_LEVELS)
    drop_columns: Sequence[str] = ("city_name", *SAME_MONTH_SALES)
    drop_warm_up: bool = True

    def __post_init__(self):
        resolve_output_columns(BASE_COLUMNS, self.features)
        if missing_required := {*MONTH_KEY, LABEL} & set(self.drop_columns) or {
            LABEL
        } & set(self.categorical):
            raise ConfigurationError(
                f"The table cannot do without {sorted(missing_required)}"
            )

    @classmethod
    def from_dict(cls, settings: Mapping) -> "MonthlyTableConfig":
        parsed = (
            {"features": parse_features(settings["features"], MONTHLY_FEATURES)}
            if "features" in settings
            else {}
        )
        return cls(**{**settings, **parsed})

    def to_dict(self) -> dict:
        return {
            "features": describe_features(self.features),
            "categorical": list(self.categorical),
            "drop_columns": list(self.drop_columns),
            "drop_warm_up": self.drop_warm_up,
        }

    @property
    def first_month(self) -> int | None:
        """The first month after the warm-up period, or None if `drop_warm_up` is disabled."""
        return (
            max((feature.reach for feature in self.features), default=0)
            if self.drop_warm_up
            else None
        )

    @property
    def encoded_columns(self) -> list[str]:
        available_columns = resolve_output_columns(BASE_COLUMNS, self.features)
        return [
            name
            for name in self.categorical
            if name in available_columns and name not in self.drop_columns
        ]

    @property
    def plain_columns(self) -> list[str]:
        """The columns passed through unchanged. Key columns are retained even if they are also encoded."""
        excluded = {*self.categorical, *self.drop_columns} - set(MONTH_KEY)
        return [
            name
            for name in resolve_output_columns(BASE_COLUMNS, self.features)
            if name not in excluded
        ]

    def without(self, feature_name: str) -> "MonthlyTableConfig":
        return replace(
            self,
            features=[
                feature for feature in self.features if feature.name != feature_name
            ],
        )

    def with_feature(self, feature: Feature) -> "MonthlyTableConfig":
        """Return a copy with `feature` appended and any existing feature of the same name removed."""
        return replace(
            self,
            features=[
                *(other for other in self.features if other.name != feature.name),
                feature,
            ],
        )

    def leak_safe(self) -> "MonthlyTableConfig":
        """Return a copy that also drops same-month prices, which leak the label: they are zero iff nothing sold."""
        return replace(self, drop_columns=(*self.drop_columns, *SAME_MONTH_PRICES))


def build_monthly_table(
    grid_df: DataFrame, config: MonthlyTableConfig, inputs: FeatureInputs
) -> DataFrame:
    """Apply features to the grid, one-hot encode categoricals, and drop excluded columns and warm-up months."""
    df = apply_features(grid_df, config.features, inputs)
    columns = config.plain_columns
    for name in config.encoded_columns:
        columns += one_hot_columns(
            name,
            KNOWN_LEVELS.get(name)
            or collect_distinct_values(df, name, MAX_INDICATOR_COLUMNS),
        )
    encoded_df = df.select(*columns)
    return (
        encoded_df.filter(F.col("date_block_num") >= config.first_month)
        if config.drop_warm_up
        else encoded_df
    )
