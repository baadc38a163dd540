"""Feature base classes and the features shared by the daily and monthly tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from shelfcast.errors import ConfigurationError
from shelfcast.operators.geography import (
    CITY_COLUMNS,
    join_cities,
    report_unknown_cities,
    get_shop_locations,
)
from shelfcast.operators.history import (
    PAIR_GROUP,
    Lag,
    add_lags,
    flag_first_shop_sales,
    flag_new_items,
)
from shelfcast.operators.peers import LEVEL_KEYS, PeerAverage, add_peer_averages
from shelfcast.sources.tables import read_table


@dataclass(frozen=True)
class FeatureInputs:
    """Context available to features in addition to the input DataFrame.

    `period` is the time column name, and `trading` is a cheap-to-compute DataFrame of the input's periods and shops.
    Data quality reports on the source tables in `data_dir` are written to `report_dir`.
    """

    period: str
    trading: DataFrame
    data_dir: str
    report_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.trading.sparkSession, self.data_dir, name)


class Feature(ABC):
    """A transformation that requires the columns in `needs` and appends the columns in `adds`."""

    name: ClassVar[str]
    needs: Sequence[str] = ()
    adds: Sequence[str] = ()
    # Maximum lookback, in periods.
    reach: int = 0

    @abstractmethod
    def apply(self, df: DataFrame, inputs: FeatureInputs) -> DataFrame: ...

    def parameters(self) -> dict:
        """Return the constructor arguments, including defaults, in a form that round-trips through JSON."""
        return {}


class City(Feature):
    """Add the shop's city name, city code, coordinates and region."""

    name = "city"
    adds = CITY_COLUMNS

    def apply(self, df, inputs):
        locations_df = get_shop_locations(
            inputs.table("shops"), inputs.table("city_coords")
        )
        report_unknown_cities(locations_df, inputs.report_dir)
        return join_cities(df, locations_df, inputs.trading).select(
            *df.columns, *self.adds
        )


class NewItem(Feature):
    """Flag each item's first period across all shops."""

    name = "is_new_item"
    adds = ("is_new_item",)

    def apply(self, df, inputs):
        return flag_new_items(df, inputs.period)


class FirstShopTransaction(Feature):
    """Flag each item's first period in each shop."""

    name = "is_first_shop_transaction"
    adds = ("is_first_shop_transaction",)

    def apply(self, df, inputs):
        return flag_first_shop_sales(df, inputs.period)


class CategoryAverages(Feature):
    """Add the category's mean sales and price for the same period, at each aggregation level in `levels`."""

    name = "category_sales"

    def __init__(self, levels: Sequence[str] = tuple(LEVEL_KEYS)):
        if not levels:
            raise ConfigurationError(
                f"Category averages need at least one of the levels {tuple(LEVEL_KEYS)}"
            )
        self.levels = list(levels)
        self.averages = [
            average for level in self.levels for average in self.averages_at(level)
        ]
        self.needs = [key for level in self.levels for key in LEVEL_KEYS[level]]
        self.adds = [average.name for average in self.averages]

    @abstractmethod
    def averages_at(self, level: str) -> Iterable[PeerAverage]: ...

    def parameters(self):
        return {"levels": self.levels}

    def apply(self, df, inputs):
        return add_peer_averages(df, inputs.period, self.averages)


class LagFeature(Feature):
    """Add lagged values of other columns for each shop and item."""

    def __init__(self, lags: Iterable[Lag]):
        self.lags = list(lags)
        self.needs = [lag.column for lag in self.lags]
        self.adds = [lag.name for lag in self.lags]
        self.reach = max((lag.distance for lag in self.lags), default=0)

    def apply(self, df, inputs):
        return add_lags(df, inputs.period, self.lags)


def parse_features(
    entries: Iterable[Mapping], feature_classes: Iterable[type[Feature]]
) -> tuple[Feature, ...]:
    """Instantiate features from config entries of the form {"name": ..., "parameters": {...}}."""
    classes_by_name = {
        feature_class.name: feature_class for feature_class in feature_classes
    }
    features = []
    for entry in entries:
        name = entry.get("name")
        if name not in classes_by_name:
            raise ConfigurationError(
                f"Unknown feature {name!r}; choose from {tuple(classes_by_name)}"
            )
        try:
            features.append(classes_by_name[name](**entry.get("parameters") or {}))
        except (TypeError, KeyError) as error:
            raise ConfigurationError(
                f"Bad parameters for feature {name!r}: {error}"
            ) from error
    return tuple(features)


def describe_features(features: Iterable[Feature]) -> list[dict]:
    """Serialize features to config entries. Inverse of `parse_features`."""
    return [
        {"name": feature.name, "parameters": feature.parameters()}
        for feature in features
    ]


def resolve_output_columns(
    base_columns: Sequence[str], features: Iterable[Feature]
) -> list[str]:
    """Return the output columns, raising if a feature precedes its dependencies or adds a duplicate column."""
    columns = list(base_columns)
    for feature in features:
        if missing := sorted(set(feature.needs) - set(columns)):
            raise ConfigurationError(
                f"Feature {feature.name!r} needs {missing}, which no earlier feature provides"
            )
        columns += feature.adds
        if len(set(columns)) < len(columns):
            raise ConfigurationError(
                f"Feature {feature.name!r} adds a column that already exists"
            )
    return columns


def apply_features(
    df: DataFrame, features: Sequence[Feature], inputs: FeatureInputs
) -> DataFrame:
    for feature in features:
        df = df.transform(feature.apply, inputs)
    return df.drop(PAIR_GROUP)
