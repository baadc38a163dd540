"""Arrow batches inside tasks: keeping them small, and viewing their texts as bytes or words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 2 << 20


def split_batches_by_size(
    batches: Batches, column: str = "text", max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices that hold at most `max_bytes` of the column, plus one more value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows that arrive sorted by `key`, in batches that split no group, each with the bounds of its groups."""

    def joined(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        return rows, run_offsets(rows[key].to_numpy(zero_copy_only=False))

    waiting = []
    for batch in filter(len, batches):
        last_start = run_offsets(batch[key].to_numpy(zero_copy_only=False))[-2]
        if last_start or (waiting and waiting[-1][key][-1] != batch[key][0]):
            yield joined([*waiting, batch.slice(0, last_start)])
            waiting = []
        waiting.append(batch.slice(last_start))
    if waiting:
        yield joined(waiting)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run of `data` as one binary value."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, end to end, as `codes` into the `vocabulary` of different words."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word of the vocabulary."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at spaces, tabs and line ends."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = (words if is_word.all() else words.filter(is_word)).dictionary_encode()
    text_of = lists.value_parent_indices().to_numpy()[is_word]
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_of,
        np.bincount(text_of, minlength=len(texts)),
    )
