"""Month-based train, validation and test splits of a feature table."""

import threading
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.errors import ConfigurationError, DataError
from shelfcast.functions.columns import first_matching_label
from shelfcast.models.scaling import Scaler
from shelfcast.models.terms import Term

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class SplitMonths:
    """The two holdout months. Months before both are used for training; any others are ignored."""

    validation: int = 32
    test: int = 33

    def __post_init__(self):
        if (
            not (isinstance(self.validation, int) and isinstance(self.test, int))
            or self.validation == self.test
        ):
            raise ConfigurationError(
                "The validation and test months must be two different month numbers"
            )

    def assign(self, rows: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Filter to the given splits and prepend a `split` column. The predicate is pushed down to the scan."""
        month = F.col("date_block_num")
        conditions = {
            TRAIN: month < min(self.validation, self.test),
            VALIDATION: month == self.validation,
            TEST: month == self.test,
        }
        predicate = reduce(or_, (conditions[split] for split in splits))
        return rows.filter(predicate).select(
            first_matching_label(conditions).alias("split"), "*"
        )


@dataclass(frozen=True)
class Splits:
    """A table with its `keys`, `label`, `features` and split months. A key column can also be a feature."""

    table: DataFrame
    keys: Sequence[str]
    label: str
    features: Sequence[str]
    months: SplitMonths

    @classmethod
    def of(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        label: str,
        months: SplitMonths,
        not_features: Sequence[str] = (),
    ) -> "Splits":
        """Create splits that use every column except the label and `not_features` as a feature."""
        features = [
            name for name in table.columns if name not in (label, *not_features)
        ]
        return cls(table, tuple(keys), label, features, months)

    @property
    def identity(self) -> list[str]:
        """The names of the split, key and label columns."""
        return ["split", *self.keys, self.label]

    def rows(self, *splits: str) -> DataFrame:
        """Return the given splits (all three by default), with the label and features in one DataFrame."""
        unused_cols = set(self.table.columns) - {*self.identity, *self.features}
        return self.months.assign(self.table, splits or SPLITS).drop(*unused_cols)

    def features_and_label(self, split: str) -> tuple[DataFrame, DataFrame]:
        """Return one split as separate feature and label DataFrames, both with the key columns."""
        df = self.rows(split).drop("split")
        return df.drop(self.label), df.select(*self.keys, self.label)


@dataclass(frozen=True)
class Dataset:
    """Splits prepared for training, with row counts and a scaler fitted on the train split only.

    `whole` is the original dataset with all features, if this one was created by `narrowed`.
    """

    splits: Splits
    sizes: dict[str, int]
    scaler: Scaler
    train_mean: float
    whole: "Dataset | None" = None
    _derived: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _deriving: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def prepare(cls, splits: Splits, required: Sequence[str] = SPLITS) -> "Dataset":
        """Count the rows per split and fit the scaler. Raise if train or another `required` split is empty."""
        schema = splits.table.schema
        if non_numeric_cols := [
            name
            for name in splits.features
            if not isinstance(schema[name].dataType, NumericType)
        ]:
            raise ConfigurationError(
                f"Models take only numbers; drop the columns {non_numeric_cols}"
            )
        stats_df = (
            splits.rows()
            .groupBy("split")
            .agg(F.count("*").alias("n_rows"), F.avg(splits.label).alias("mean"))
        )
        stats_by_split = {row.split: row for row in stats_df.collect()}
        if empty_splits := [
            split
            for split in SPLITS
            if split in (TRAIN, *required) and split not in stats_by_split
        ]:
            raise DataError(
                f"No rows in split {', '.join(empty_splits)} with {splits.months}"
            )
        sizes = {split: row.n_rows for split, row in stats_by_split.items()}
        return cls(
            splits,
            sizes,
            Scaler.fit(splits.rows(TRAIN), splits.features),
            stats_by_split[TRAIN].mean,
        )

    def narrowed(self, splits: Splits) -> "Dataset":
        """Return a dataset for `splits`, which must hold the same rows with fewer features. Statistics are reused."""
        scaler = Scaler({name: self.scaler.ranges[name] for name in splits.features})
        return replace(self, splits=splits, scaler=scaler, whole=self.whole or self)

    def get(self, *splits: str, scaled: bool = False) -> DataFrame:
        """Return the given splits (all three by default). Keys and label are never scaled."""
        df = self.splits.rows(*splits)
        return self.scaler.scale(df, self.splits.identity) if scaled else df

    @cached_property
    def terms(self) -> list[Term]:
        """The scaled features for `pack_terms`. Valid for the train and validation splits, but not the test split."""
        return self.scaler.terms(self.get(VALIDATION))

    def derive_once[T](self, func: Callable[..., T], *args: Hashable) -> T:
        """Return `func(self, *args)`, memoized across all models fitted on this dataset."""
        with self._deriving:
            if (func, args) not in self._derived:
                self._derived[func, args] = func(self, *args)
            return self._derived[func, args]
