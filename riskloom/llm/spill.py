"""Arrays and a priority queue that spill to disk when a task exceeds its memory budget."""

import heapq
import mmap
import tempfile
import weakref
from collections.abc import Iterable
from itertools import count

import numpy as np

_FILE_BYTES = 64 << 20
_BLOCKS_IN_MEMORY = 1024


class SpillAllocator:
    """Allocates arrays in memory up to a budget, then spills to memory-mapped files.

    Spill files are anonymous, so they are deleted when their last array is freed or the process
    exits. If ``spill_dir`` is None, everything stays in memory.
    """

    def __init__(self, memory_bytes: int, spill_dir: str | None):
        self.block = max(memory_bytes // _BLOCKS_IN_MEMORY, 16)
        self.spilled_bytes = 0
        self._free_bytes = memory_bytes
        self._folder = spill_dir
        self._unused = np.empty(0, np.uint8)

    def zeros(self, length: int, dtype) -> np.ndarray:
        size = length * np.dtype(dtype).itemsize
        if size <= self._free_bytes or self._folder is None:
            array = np.zeros(length, dtype)
            self._free_bytes -= size
            weakref.finalize(array, self._release, size)
            return array
        if size > len(self._unused):
            with tempfile.TemporaryFile(dir=self._folder) as file:
                file.truncate(max(size, _FILE_BYTES))
                self._unused = np.frombuffer(mmap.mmap(file.fileno(), 0), np.uint8)
        array, self._unused = self._unused[:size], self._unused[size + -size % 8 :]
        self.spilled_bytes += size
        return array.view(dtype)

    def keep(self, values: np.ndarray) -> np.ndarray:
        """Return a copy of ``values`` that counts against the memory budget."""
        copied = self.zeros(values.size, values.dtype).reshape(values.shape)
        copied[:] = values
        return copied

    def join(self, arrays: Iterable[np.ndarray], dtype) -> np.ndarray:
        """Concatenate already allocated arrays into one that counts against the memory budget."""
        arrays = list(arrays)
        result = self.zeros(sum(map(len, arrays)), dtype)
        return np.concatenate(arrays, out=result) if arrays else result

    def blocks(self, length: int) -> Iterable[slice]:
        """Split ``range(length)`` into slices small enough to process in memory."""
        starts = range(0, length, self.block)
        return (slice(start, min(start + self.block, length)) for start in starts)

    def _release(self, size: int) -> None:
        self._free_bytes += size


class PriorityQueue:
    """A stable external-memory priority queue: pops by ascending key, ties in insertion order.

    Tuples are the columns of an array whose first row holds their keys. They are stored as sorted
    runs through the allocator and popped one key range at a time. ``bounds`` are the exclusive
    upper bounds of these ranges. A range must either hold few tuples or cover a single key, which
    is popped block by block.
    """

    def __init__(self, bounds: np.ndarray, allocator: SpillAllocator):
        self._bounds, self._workspace = bounds, allocator
        self._is_single = np.diff(bounds, prepend=0) == 1
        self._runs, self._arrivals = [], count()

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, tuples: np.ndarray) -> None:
        run = self._workspace.zeros(tuples.size, tuples.dtype).reshape(tuples.shape)
        self._shelve(_sort_by_key(tuples, run), next(self._arrivals))

    def pop(self) -> tuple[np.ndarray, int]:
        """Return the next tuples in order, and the smallest key that may be pushed afterwards."""
        range_idx = self._runs[0][0]
        end = self._bounds[range_idx]
        is_single_key = self._is_single[range_idx]
        parts = []
        capacity = self._workspace.block if is_single_key else np.inf
        while self._runs and self._runs[0][0] == range_idx and capacity > 0:
            _, seq_num, run = heapq.heappop(self._runs)
            split_idx = run[0].searchsorted(end)
            parts.append(run[:, :split_idx])
            self._shelve(run[:, split_idx:], seq_num)
            capacity -= split_idx
        tuples = np.concatenate(parts, axis=1)
        return (tuples, end - 1) if is_single_key else (_sort_by_key(tuples), end)

    def _shelve(self, run: np.ndarray, seq_num: int) -> None:
        if run.size:
            first_range = int(self._bounds.searchsorted(run[0, 0], "right"))
            heapq.heappush(self._runs, (first_range, seq_num, run))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys.

    Packs each key with its index and sorts the packed values, which is much faster than argsort.
    """
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def _sort_by_key(tuples: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    return tuples.take(stable_argsort(tuples[0]), axis=1, out=out, mode="clip")
