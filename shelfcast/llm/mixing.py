"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of its shuffled documents, repeated once per epoch. A queued document's virtual finish time is
its source's cumulative word count, including that document, divided by the source's target. Sorting all queues by
finish time interleaves them so that every prefix has the target mix. The result is truncated at the word budget.

Edge cases: null text counts as zero words, and documents with no words are never sampled. A null source is treated as
its own source. Rows with a null doc_id are dropped and the rest are deduplicated by doc_id. Ties are broken by source
order, epoch and doc_id, so results are deterministic. Empty input produces an empty mix. Other columns are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.llm.corpus import (
    deduplicate_by_key,
    materialize,
    materialize_for_join,
    text_or_empty,
)
from shelfcast.llm.totals import add_exclusive_prefix_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Source weights and sampling limits for a mix.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources sorted by name, nulls last. The word budget is `budget_share` times the corpus word
    count, and each document is sampled at most `max_epochs` times.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ConfigurationError(
                "A mix needs weights and a budget that are not negative, and one epoch or more"
            )

    def weight_of(self, source: Column, source_no: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit([float(weight) for weight in self.weights])[
            source_no % len(self.weights)
        ]

    def epochs(self) -> Column:
        return F.explode(F.lit(list(range(self.max_epochs))))

    def lot(self) -> Column:
        """Return the seeded hash that orders documents pseudo-randomly within an epoch."""
        return F.xxhash64("doc_id", "epoch", F.lit(self.seed)).alias("lot")

    def turn(self) -> Column:
        """Return the sort key for a source's queue."""
        return F.struct("epoch", self.lot(), "doc_id")


@dataclass(frozen=True)
class Mix:
    """A sampling plan. `sizes` has one row per document, `targets` per source, and `schedule` per sampled occurrence.

    The schedule has doc_id, epoch, size, source_no, finish_time and words_before (the word offset in the mixed stream).
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame
    settings: MixSettings

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, the source's target, taken (words sampled) and source per document."""
        sampled_words = self.schedule.groupBy("doc_id").agg(
            F.sum("size").alias("taken")
        )
        return (
            self.sizes.join(sampled_words, "doc_id", "left")
            .join(self.targets, "source_key")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                F.zeroifnull("taken").alias("taken"),
                "source",
            )
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled occurrence. `docs` must be the documents the mix was planned for.

        The mix samples a prefix of each source's queue, so rows can be filtered against the source's last sampled
        sort key. This only needs a join with one row per source, which avoids shuffling the text.
        """
        cutoffs = self.schedule.groupBy("source_no").agg(
            F.max(self.settings.turn()).alias("last_turn")
        )
        cutoffs = cutoffs.join(self.targets, "source_no").select(
            "source_key", "last_turn"
        )
        return (
            deduplicate_by_key(docs)
            .filter(F.col("text").rlike(WORD_PATTERN))
            .select("doc_id", _source_join_key(), F.struct("*").alias("row"))
            .join(materialize_for_join(cutoffs, "last-turns"), "source_key")
            .withColumn("epoch", self.settings.epochs())
            .filter(self.settings.turn() <= F.col("last_turn"))
            .select("row.*")
        )


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> Mix:
    """Plan the mix for documents with doc_id, text and source. Text is read once and never shuffled."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        deduplicate_by_key(docs).select(
            "doc_id", _source_join_key(), word_count.alias("size")
        ),
        "sizes",
    )
    targets, budget = _compute_source_targets(sizes, settings)

    queued = (
        sizes.join(targets.filter("target > 0"), "source_key")
        .filter("size > 0")
        .withColumn("epoch", settings.epochs())
        .select("source_no", "epoch", settings.lot(), "doc_id", "size", "target")
    )
    finish_times = add_exclusive_prefix_sums(
        queued, ["source_no"], ["epoch", "lot", "doc_id"], served=F.col("size")
    ).select(
        "doc_id",
        "epoch",
        "size",
        "source_no",
        F.expr("(served + size) / target").alias("finish_time"),
    )
    order_by = ["finish_time", "source_no", "epoch", "doc_id"]
    merged = add_exclusive_prefix_sums(
        materialize(finish_times, "queues"), [], order_by, words_before=F.col("size")
    )
    # Include the document that crosses the budget if at least half of it fits.
    return Mix(
        sizes,
        targets,
        merged.filter(F.expr("words_before + size / 2") <= budget),
        settings,
    )


def _source_join_key() -> Column:
    """Return a non-null join key for the source that sorts by name, nulls last."""
    return F.struct(
        F.col("source").isNull().alias("is_null"), text_or_empty("source")
    ).alias("source_key")


def _compute_source_targets(
    sizes: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Return per-source word targets and the total budget, redistributing any source's shortfall by weight.

    Uses water-filling: all non-exhausted sources get the same number of words per unit of weight. Assuming that the
    first n sources to run out are exhausted gives a lower bound on that level, and the correct n gives the maximum.
    """
    totals = materialize(
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    )
    sources = add_exclusive_prefix_sums(totals, [], ["source_key"], source_no=F.lit(1))
    sources = materialize(
        sources.withColumn(
            "source", F.when(~F.col("source_key.is_null"), F.col("source_key.source"))
        )
        .withColumn("weight", settings.weight_of(F.col("source"), F.col("source_no")))
        .withColumn("supply", F.col("source_size") * settings.max_epochs),
        "sources",
    )
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    budget = settings.budget_share * total_words

    weighted = sources.filter("weight > 0").withColumn(
        "runs_out_at", F.col("supply") / F.col("weight")
    )
    prefix_sum_cols = {
        "supply_before": F.col("supply"),
        "weight_before": F.col("weight"),
    }
    bounds = add_exclusive_prefix_sums(
        weighted, [], ["runs_out_at", "source_no"], **prefix_sum_cols
    )
    level_bound = F.try_divide(
        budget - F.col("supply_before"), total_weight - F.col("weight_before")
    )
    level = bounds.agg(F.max(level_bound)).first()[0] or 0.0
    target = F.least(F.col("supply").cast("double"), F.col("weight") * level)
    return (
        materialize_for_join(
            sources.withColumn("target", target).drop("supply"), "targets"
        ),
        budget,
    )
