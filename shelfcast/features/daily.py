"""Feature table at (day, shop, item) grain, for daily demand analysis and modelling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from shelfcast.features.base import (
    CategoryAverages,
    City,
    Feature,
    FirstShopTransaction,
    LagFeature,
    NewItem,
    resolve_output_columns,
    parse_features,
)
from shelfcast.functions.numbers import revenue
from shelfcast.operators.calendar import DAY_FEATURES, add_day_features
from shelfcast.operators.cleaning import (
    CLEAN_COLUMNS,
    DAILY_LIMITS,
    Limits,
    validate_outlier_rule,
)
from shelfcast.operators.history import Lag
from shelfcast.operators.peers import PeerAverage, add_peer_averages_by_pair

LABEL = "item_cnt_day"


class DayCalendar(Feature):
    """Add the date's position in the week, month and year, plus business day and holiday flags."""

    name = "time"
    adds = DAY_FEATURES

    def apply(self, df, inputs):
        return add_day_features(df, inputs.table("holiday_dates"))


class DayRevenue(Feature):
    """Add daily revenue, computed as price times units sold."""

    name = "revenue"
    adds = ("item_revenue_day",)

    def apply(self, df, inputs):
        return df.withColumn("item_revenue_day", revenue())


class DayCategoryAverages(CategoryAverages):
    """Add daily category averages, computed only over items with sales that day."""

    def averages_at(self, level):
        yield PeerAverage(f"{level}_category_cnt_day", "item_cnt_day", level)
        yield PeerAverage(f"{level}_category_item_price", "item_price", level)

    def apply(self, df, inputs):
        return add_peer_averages_by_pair(df, inputs.period, self.averages)


class DayLags(LagFeature):
    """Lag each column in `columns` by each offset in `lags`, measured in calendar days."""

    name = "daily_lags"

    def __init__(
        self, columns: Sequence[str], lags: Sequence[int], fill_value: float = 0
    ):
        self.settings = {
            "columns": list(columns),
            "lags": list(lags),
            "fill_value": fill_value,
        }
        super().__init__(
            Lag(column, offset, fill_value) for column in columns for offset in lags
        )

    def parameters(self):
        return self.settings


DAILY_FEATURES = (
    DayCalendar,
    DayRevenue,
    City,
    NewItem,
    FirstShopTransaction,
    DayCategoryAverages,
    DayLags,
)


@dataclass(frozen=True)
class DailyTableConfig:
    """Outlier removal settings (see `clean_daily_sales`) and the ordered features to build after cleaning."""

    features: Sequence[Feature] = (
        City(),
        DayRevenue(),
        DayCategoryAverages(),
        DayLags(columns=["item_cnt_day", "shop_category_cnt_day"], lags=[1, 2, 4, 6]),
    )
    outlier_rule: str = "threshold"
    limits: Limits = field(default_factory=lambda: DAILY_LIMITS)

    def __post_init__(self):
        resolve_output_columns(CLEAN_COLUMNS, self.features)
        validate_outlier_rule(self.outlier_rule)

    @classmethod
    def from_dict(cls, settings: Mapping) -> "DailyTableConfig":
        parsed = (
            {"features": parse_features(settings["features"], DAILY_FEATURES)}
            if "features" in settings
            else {}
        )
        return cls(**{**settings, **parsed})

    @property
    def columns(self) -> list[str]:
        return resolve_output_columns(CLEAN_COLUMNS, self.features)
