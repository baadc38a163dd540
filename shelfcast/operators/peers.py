"""Peer group averages over rows with the same category and period, at company, city or shop level."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.operators.history import PAIR_GROUP
from shelfcast.sources.staging import prepare_lookup_table, prepare_numeric_lookup_table

# Grouping keys for each level, in addition to period and category.
LEVEL_KEYS = {"company": (), "city": ("city_id",), "shop": ("shop_id",)}

ROWS_PER_SLICE = 250_000


@dataclass(frozen=True)
class PeerAverage:
    """An output column `name` holding the peer group mean of `measure` at `level`, truncated to an integer if `whole`."""

    name: str
    measure: str
    level: str
    whole: bool = False

    def __post_init__(self):
        if self.level not in LEVEL_KEYS:
            raise ConfigurationError(
                f"Unknown level {self.level!r}; choose from {tuple(LEVEL_KEYS)}"
            )


def add_peer_averages(
    df: DataFrame, period: str, averages: Sequence[PeerAverage]
) -> DataFrame:
    """Add the peer group averages to every row. Scans `df` twice.

    Items are skewed toward a few categories, so this avoids a window over the input rows. It aggregates once
    at the finest grain, rolls those sums up to the coarser levels, and attaches the results in a single join.
    """
    means = prepare_numeric_lookup_table(_compute_peer_means(df, period, averages))
    output_columns = [average.name for average in averages]
    return df.join(means, [period, *_peer_keys(averages)]).select(
        *df.columns, *output_columns
    )


def add_peer_averages_by_pair(
    df: DataFrame, period: str, averages: Sequence[PeerAverage]
) -> DataFrame:
    """Like `add_peer_averages`, for a means table too large to broadcast. Uses one shuffle that `add_lags` reuses.

    Rows and means are co-partitioned by category and shop, regardless of period. Large groups are salted
    by item, and the means are replicated for each salt value. The result is partitioned by the added
    `PAIR_GROUP` column. Scans `df` three times.
    """
    keys = _peer_keys(averages)
    n_slices = F.col("n_slices")
    slice_counts = prepare_lookup_table(
        df.groupBy(*keys).agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias("n_slices"))
    )
    salted = df.join(slice_counts, keys).withColumn(
        "slice", F.pmod(F.xxhash64("item_id"), n_slices)
    )
    means = (
        _compute_peer_means(df, period, averages)
        .join(slice_counts, keys)
        .withColumn("is_mean", F.lit(True))
    )
    replicated_means = means.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )

    # A join would also shuffle by period, spreading each shop-item pair's history across partitions.
    peer_window = Window.partitionBy(period, PAIR_GROUP, *keys)
    mean_columns = {
        average.name: F.first(average.name, ignorenulls=True).over(peer_window)
        for average in averages
    }
    return (
        salted.unionByName(replicated_means, allowMissingColumns=True)
        .withColumn(PAIR_GROUP, F.xxhash64(*keys, "slice"))
        .repartition(PAIR_GROUP)
        .withColumns(mean_columns)
        .filter(F.isnull("is_mean"))
        .select(*df.drop(PAIR_GROUP).columns, *mean_columns, PAIR_GROUP)
    )


def _peer_keys(averages: Sequence[PeerAverage]) -> list[str]:
    """Return the grouping keys for the finest grain required by `averages`, excluding the period."""
    return [
        "item_category_id",
        *sorted({key for average in averages for key in LEVEL_KEYS[average.level]}),
    ]


def _compute_peer_means(
    df: DataFrame, period: str, averages: Sequence[PeerAverage]
) -> DataFrame:
    base_keys = [period, "item_category_id"]
    group_keys = [period, *_peer_keys(averages)]
    measures = sorted({average.measure for average in averages})
    sums = df.groupBy(*group_keys).agg(
        F.count("*").alias("n_peers"), *(F.sum(name).alias(name) for name in measures)
    )

    def roll_up(name: str, level: str) -> Column:
        return (
            F.col(name)
            if level == "shop"
            else F.sum(name).over(Window.partitionBy(*base_keys, *LEVEL_KEYS[level]))
        )

    def compute_mean(average: PeerAverage) -> Column:
        mean = roll_up(average.measure, average.level) / roll_up(
            "n_peers", average.level
        )
        return (mean.cast("bigint") if average.whole else mean).alias(average.name)

    return (
        sums.repartition(*base_keys)
        .sortWithinPartitions(*group_keys)
        .select(*group_keys, *map(compute_mean, averages))
    )
