"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous, so they are cleaned up however the task exits and a retry starts from a clean state.
"""

import pickle
import sys
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ScratchSpace:
    """Spill directory and memory budget.

    Queues spill above `memory_bytes` and arrays above one eighth of it. Spilling is disabled if `folder` is None.
    """

    folder: str | None = None
    memory_bytes: int = 64 << 20

    def zeros(self, size: int, dtype: np.dtype) -> np.ndarray:
        if (
            self.folder is None
            or size * np.dtype(dtype).itemsize <= self.memory_bytes // 8
        ):
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    @property
    def step(self) -> int:
        """Chunk size in elements, small enough to fit the memory budget and the CPU cache."""
        return min(max(self.memory_bytes // 128, 16), 1 << 16)

    def steps(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.step, size))
            for start in range(0, size, self.step)
        ]


class SpillingQueue:
    """A priority queue of arrays with small integer priorities, FIFO within each priority."""

    def __init__(self, scratch: ScratchSpace):
        self._scratch = scratch
        self._in_memory: dict[int, list[np.ndarray]] = defaultdict(list)
        self._on_disk: dict[int, list[int]] = defaultdict(list)
        self._bytes_in_memory = 0
        self._file = None

    def __enter__(self) -> "SpillingQueue":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, rows: np.ndarray) -> None:
        self._in_memory[priority].append(rows.copy())
        self._bytes_in_memory += sys.getsizeof(self._in_memory[priority][-1])
        if (
            self._scratch.folder is not None
            and self._bytes_in_memory > self._scratch.memory_bytes
        ):
            self._spill()

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Dequeue all rows with the given priority in bounded-size chunks, including rows pushed during iteration."""
        while self._on_disk[priority] or self._in_memory[priority]:
            if self._on_disk[priority]:
                self._file.seek(self._on_disk[priority].pop(0))
                rows = pickle.load(self._file)
            else:
                self._bytes_in_memory -= sum(
                    map(sys.getsizeof, self._in_memory[priority])
                )
                rows = np.concatenate(self._in_memory.pop(priority))
            yield from (rows[chunk] for chunk in self._scratch.steps(len(rows)))

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile(dir=self._scratch.folder)
        for priority, arrays in self._in_memory.items():
            if arrays:
                self._on_disk[priority].append(self._file.seek(0, 2))
                pickle.dump(np.concatenate(arrays), self._file)
        self._in_memory.clear()
        self._bytes_in_memory = 0
