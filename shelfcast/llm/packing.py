"""Best-fit bin packing of document pieces into training sequences, planned from a histogram of piece lengths.

The planner runs best-fit decreasing on groups of equal-length pieces and runs of equally full sequences, so the plan
size depends on the sequence length rather than the corpus size. Pieces are then joined to slots by length and rank.
Consecutive ranks are assigned round-robin across a run, so copies of a piece sampled twice by a mix share a sequence
only if the run has a single sequence or the copies fall on either side of a run boundary.

Edge cases: every row is packed, including duplicates and rows with null ids. Equal-length pieces are ranked by
`order_by`. A length that is null, below 1 or above the capacity raises DataError. Empty input produces an empty
result. Other columns are passed through, except sequence_id and offset, which are overwritten.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import DataError
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm.corpus import materialize
from shelfcast.llm.totals import add_exclusive_prefix_sums
from shelfcast.sources.staging import broadcast_if_small, collect_small


class Slots(NamedTuple):
    """Assignment of equal-length pieces ranked in [first_rank, end_rank) to a run of sequences, `per_sequence` each."""

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan slots from piece counts by length, equivalent to running best-fit decreasing on individual pieces."""
    plan, n_opened = [], 0
    open_runs: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, sequence count), sorted fullest first.
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            best_fit_idx = bisect_left(open_runs, (length,))
            if best_fit_idx < len(open_runs):
                free_space, first_sequence, n_sequences = open_runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = n_opened
                n_sequences = -(-(count - n_placed) // (capacity // length))
                n_opened += n_sequences
            per_sequence = min(free_space // length, count - n_placed)
            n_filled = min(n_sequences, (count - n_placed) // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_placed,
                    n_placed + n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_filled * per_sequence
            if free_space > per_sequence * length:
                insort(
                    open_runs,
                    (free_space - per_sequence * length, first_sequence, n_filled),
                )
            if n_filled < n_sequences:
                insort(
                    open_runs,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
    return plan


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length`. Each sequence is filled contiguously from offset 0."""
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(
        pieces.select(
            "length", F.struct(*order_by).alias("turn"), F.struct("*").alias("row")
        ),
        "pieces",
    )
    histogram = dict(
        collect_small(pieces.groupBy("length").count(), "different lengths", capacity)
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise DataError(f"Every piece must have a length from 1 to {capacity}")

    plan = plan_best_fit(histogram, capacity)
    slots = create_local_dataframe(
        pieces.sparkSession, plan, ", ".join(f"{name} long" for name in Slots._fields)
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    n_sequences = "((end_rank - first_rank) div per_sequence)"
    return (
        add_exclusive_prefix_sums(pieces, ["length"], ["turn"], rank=F.lit(1))
        .join(broadcast_if_small(slots, len(plan)), join_condition)
        .select(
            "row.*",
            F.expr(f"first_sequence + (rank - first_rank) % {n_sequences}").alias(
                "sequence_id"
            ),
            F.expr(
                f"first_offset + (rank - first_rank) div {n_sequences} * slot_length"
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per sequence and collect the pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumns(
            {
                "token_ids": token_ids,
                "doc_ids": F.col("pieces.doc_id"),
                "offsets": F.col("pieces.offset"),
            }
        )
        .drop("pieces")
    )
