"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

An *LMS position* (leftmost S-type, or valley) is where the symbols stop decreasing and will next
increase. Once the LMS suffixes are sorted, an ascending and a descending pass induce the order of
the rest: each suffix popped from a disk-backed priority queue pushes its left neighbour. The LMS
suffixes are sorted by ranking the LMS substrings and recursing on the reduced string of ranks. LCP
values are propagated through both passes and back up the recursion.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory", with two
changes: tuples are batched, and symbols are read from the text, which may be memory-mapped.
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import run_start_mask, runs
from riskloom.llm.spill import PriorityQueue, SpillAllocator, stable_argsort

# Each batch holds suffix positions and each suffix's LCP with the previous suffix.
SuffixBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, cap: int, workspace: SpillAllocator
) -> SuffixBatches:
    """Yield all suffixes in descending order, with LCP values capped at ``cap`` symbols."""
    if len(text):
        level = _RecursionLevel(text, alphabet_size, workspace)
        seeds = _reverse_suffixes(level.sorted_valleys(cap), workspace)
        yield from ((positions, lcp) for _, positions, lcp in level.induce(seeds, cap))


class _RecursionLevel:
    """Induced sorting state for the text at one recursion level.

    Tuples are (key, position, LCP). The key is twice the rank of the suffix's first symbol in the
    direction of the pass, plus one for a seed so that seeds sort after induced suffixes.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: SpillAllocator):
        self._text = text
        self._alphabet = alphabet_size
        self._workspace = workspace
        self._type = np.int32 if max(len(text), alphabet_size) < 1 << 29 else np.int64
        self._valleys = workspace.join(
            map(workspace.keep, self._find_valleys()), self._type
        )

    def sorted_valleys(self, cap: int) -> SuffixBatches:
        """Yield the LMS suffixes in descending order."""
        lms, last_pos = self._valleys, len(self._text)
        ranks, n_distinct = self._name_stretches()
        for indices, reduced_lcp in sort_suffixes(
            ranks, n_distinct, cap // 2 + 1, self._workspace
        ):
            positions = lms[indices]
            base_lcp = np.minimum(lms[indices + reduced_lcp] - positions, cap)
            previous = np.append(last_pos, positions[:-1])
            extra = self._common_prefix(
                positions + base_lcp, previous + base_lcp, cap - base_lcp
            )
            yield positions, base_lcp + extra
            last_pos = positions[-1]

    def induce(self, seeds: SuffixBatches, cap: int) -> Iterator[np.ndarray]:
        """Induce the tuples of all suffixes in descending order from ascending LMS seeds."""
        ascending = _rebatch(
            self._sweep(seeds, cap, downward=False), self._workspace.block
        )
        l_type = (
            tuple(tuples[1:].compress(tuples[0] & 1 == 0, axis=1))
            for tuples in ascending
        )
        descending = self._sweep(
            _reverse_suffixes(l_type, self._workspace), cap, downward=True
        )
        return _rebatch(descending, self._workspace.block)

    def _find_valleys(self) -> Iterator[np.ndarray]:
        text = self._text
        changes = np.empty(0, self._type)
        for block in self._workspace.blocks(len(text) - 1):
            block_changes = (
                np.flatnonzero(text[1:][block] != text[:-1][block]) + block.start + 1
            )
            changes = np.append(changes[-1:], block_changes.astype(self._type))
            is_decrease = text[changes] < text[changes - 1]
            yield changes[:-1][is_decrease[:-1] & ~is_decrease[1:]]

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Rank the LMS substrings by inducing from the unsorted LMS positions."""
        text = self._text
        lms = self._valleys
        workspace = self._workspace
        # LMS positions are never adjacent, so position // 2 is a unique index.
        lms_index = workspace.zeros(len(text) // 2 + 1, self._type)
        for block in workspace.blocks(len(lms)):
            lms_index[lms[block] // 2] = np.arange(block.start, block.stop)
        seeds = ((lms[b], np.zeros_like(lms[b])) for b in workspace.blocks(len(lms)))

        ranks = workspace.zeros(len(lms), self._type)
        n_distinct = 0
        last_pos, last_length = len(text), 0
        for keys, positions, _ in self.induce(seeds, cap=0):
            s_type = positions.compress((keys & 1 == 0) & (positions > 0))
            starts = s_type.compress(text.take(s_type - 1) > text.take(s_type))
            if not len(starts):
                continue
            indices = lms_index.take(starts // 2)
            is_last = indices + 1 == len(lms)
            lengths = np.where(is_last, len(text), lms.take(indices + 1, mode="clip"))
            lengths += 1 - starts
            limits = np.where(
                lengths == np.append(last_length, lengths[:-1]), lengths, 0
            )
            is_new = (
                self._common_prefix(starts, np.append(last_pos, starts[:-1]), limits)
                < lengths
            )
            ranks[indices] = n_distinct + np.cumsum(is_new)
            n_distinct += int(is_new.sum())
            last_pos, last_length = starts[-1], lengths[-1]
        return np.subtract(n_distinct, ranks, out=ranks), n_distinct

    def _sweep(
        self, seeds: SuffixBatches, cap: int, downward: bool
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and their induced suffixes in order. Skip LCP values if ``cap`` is 0."""
        queue = PriorityQueue(self._key_ranges(downward), self._workspace)
        if not downward:
            last = np.array([len(self._text) - 1], self._type)
            queue.push(
                np.stack([self._keys(last, downward), last, np.zeros_like(last)])
            )
        for positions, lcp in seeds:
            keys = self._keys(positions, downward) + 1
            queue.push(np.stack([keys, positions, lcp], dtype=self._type))

        minima = _PrefixMinima(self._alphabet, cap, self._workspace) if cap else None
        previous = (-2, 0)
        while queue:
            tuples, end = queue.pop()
            tuples, next_keys, added = self._complete(tuples, end, downward)
            inducers = np.flatnonzero(next_keys >= end)
            keys = next_keys.take(inducers)
            lcp = np.zeros_like(keys)
            if minima:
                self._mend_prefixes(tuples, added, previous, cap)
                lcp = minima.induced(tuples[2], inducers, keys >> 1)
                previous = tuples[:2, -1]
            queue.push(np.stack([keys, tuples[1].take(inducers) - 1, lcp]))
            yield tuples

    def _complete(
        self, popped: np.ndarray, end: int, downward: bool
    ) -> tuple[np.ndarray, ...]:
        """Merge in induced suffixes with keys below ``end``, whose key range was already popped.

        Returns the sorted tuples, the key each one induces, and the indices of the added tuples.
        """
        size = popped.shape[1]
        parts, inducers = [popped], [np.arange(size)]
        next_keys = [self._induced_keys(popped, downward)]
        while len(rows := np.flatnonzero((next_keys[-1] >= 0) & (next_keys[-1] < end))):
            added = parts[-1].take(rows, axis=1)
            added[0], added[1] = next_keys[-1][rows], added[1] - 1
            inducers.append(rows + size - parts[-1].shape[1])
            parts.append(added)
            next_keys.append(self._induced_keys(added, downward))
            size += len(rows)
        if len(parts) == 1:
            return popped, next_keys[0], rows
        tuples = np.hstack(parts)
        order = _induction_order(tuples[0], np.concatenate(inducers), popped.shape[1])
        added_indices = np.flatnonzero(order >= popped.shape[1])
        return (
            tuples.take(order, axis=1),
            np.concatenate(next_keys).take(order),
            added_indices,
        )

    def _mend_prefixes(
        self, tuples: np.ndarray, added: np.ndarray, previous, cap: int
    ) -> None:
        """Fix LCP values in place. Only a queued tuple that follows an equal key has a valid one."""
        keys, positions, lcp = tuples
        last_key, last_pos = previous
        key_diffs = np.insert(keys[:-1], 0, last_key) ^ keys
        key_diffs[added] |= 1
        lcp *= key_diffs == 0
        unknown = np.flatnonzero(key_diffs == 1)
        prev_positions = np.where(unknown > 0, positions[unknown - 1], last_pos)
        lcp[unknown] = self._common_prefix(positions[unknown], prev_positions, cap)

    def _induced_keys(self, tuples: np.ndarray, downward: bool) -> np.ndarray:
        """Return the key of each tuple's left neighbour, or -1 if this pass does not induce it."""
        keys = self._keys(tuples[1] - 1, downward)
        return (keys + 1) * ((keys >= tuples[0]) & (tuples[1] > 0)) - 1

    def _keys(self, positions: np.ndarray, downward: bool) -> np.ndarray:
        symbols = self._text.take(positions).astype(self._type, copy=False)
        return 2 * (self._alphabet - 1 - symbols if downward else symbols)

    def _key_ranges(self, downward: bool) -> np.ndarray:
        """Sample upper bounds for evenly sized key ranges. Hot keys get their own ranges."""
        length = len(self._text)
        n_ranges = max(length // self._workspace.block, length.bit_length() // 2, 1)
        sample = np.random.default_rng(0).integers(length, size=16 * n_ranges)
        quantiles = np.sort(self._keys(sample, downward))[::16]
        hot_keys = quantiles[~run_start_mask(quantiles)]
        upper_bounds = [quantiles, hot_keys + 1, hot_keys + 2, [2 * self._alphabet]]
        return np.unique(np.concatenate(upper_bounds)).astype(self._type)

    def _common_prefix(self, a: np.ndarray, b: np.ndarray, limits) -> np.ndarray:
        limits = np.minimum(limits, len(self._text) - np.maximum(a, b))
        lcp, offset = np.zeros(len(a), self._type), 0
        active = np.flatnonzero(limits > 0)
        while len(active):
            shifted = self._text[offset:]
            active = active.compress(
                shifted.take(a.take(active)) == shifted.take(b.take(active))
            )
            offset += 1
            lcp[active] = offset
            active = active.compress(limits.take(active) > offset)
        return lcp


class _PrefixMinima:
    """Range-minimum tracker for computing the LCP values of induced suffixes.

    Two suffixes induced consecutively for the same symbol have an LCP of one plus the minimum LCP
    popped between their inducers. Values are capped, so tracking when each was last seen is enough.
    """

    def __init__(self, alphabet_size: int, cap: int, workspace: SpillAllocator):
        self._cap, self._clock = cap, 1
        self._induced_at = workspace.zeros(alphabet_size, np.int64)
        self._seen_at = np.zeros(cap + 1, np.int64)

    def induced(
        self, lcp: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCP values of the suffixes induced by rows ``inducers`` of a popped batch."""
        induced_lcp = np.empty(len(inducers), lcp.dtype)
        if len(inducers):
            order = stable_argsort(symbols)
            rows = inducers[order]
            starts, counts = runs(symbols[order])
            unique_symbols = symbols[order[starts]]
            min_lcp = np.minimum.reduceat(np.append(lcp, 0), np.append(0, rows + 1))[
                :-1
            ]
            last_seen_at_most = np.maximum.accumulate(self._seen_at)
            prior_min = last_seen_at_most.searchsorted(
                self._induced_at[unique_symbols], "right"
            )
            min_lcp[starts] = np.minimum(
                prior_min, np.minimum.accumulate(lcp)[rows[starts]]
            )
            induced_lcp[order] = np.minimum(min_lcp + 1, self._cap)
            self._induced_at[unique_symbols] = self._clock + rows[starts + counts - 1]
        np.maximum.at(
            self._seen_at, lcp, np.arange(self._clock, self._clock + len(lcp))
        )
        self._clock += len(lcp)
        return induced_lcp


def _induction_order(
    keys: np.ndarray, inducers: np.ndarray, n_queued: int
) -> np.ndarray:
    """Argsort by key. Ties put the first ``n_queued`` tuples first, then follow induction order.

    Ties are resolved by pointer doubling along the chain of inducers.
    """
    ranks = keys.astype(np.int64) * len(keys) + np.minimum(
        np.arange(len(keys)), n_queued
    )
    tied = np.arange(n_queued, len(keys))
    while len(tied):
        tied = tied[np.lexsort((ranks[inducers[tied]], ranks[tied]))]
        was_group_start = run_start_mask(ranks[tied])
        is_group_start = was_group_start | run_start_mask(ranks[inducers[tied]])
        new_starts, old_starts = np.maximum.accumulate(
            np.arange(len(tied)) * np.stack([is_group_start, was_group_start]), axis=1
        )
        ranks[tied] += new_starts - old_starts
        inducers[tied] = inducers[inducers[tied]]
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
    return np.argsort(ranks, kind="stable")


def _rebatch(batches: Iterator[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    buffer, remaining = [], min_size
    for tuples in batches:
        buffer.append(tuples)
        remaining -= tuples.shape[1]
        if remaining <= 0:
            yield np.hstack(buffer)
            buffer, remaining = [], min_size
    if buffer:
        yield np.hstack(buffer)


def _reverse_suffixes(
    suffixes: SuffixBatches, workspace: SpillAllocator
) -> SuffixBatches:
    """Reverse the suffix order, shifting LCP values so each still refers to the previous suffix."""
    blocks = [workspace.keep(np.stack(block)) for block in suffixes if len(block[0])]
    carry = 0
    while blocks:
        positions, lcp = blocks.pop()[:, ::-1]
        yield positions, np.insert(lcp[:-1], 0, carry)
        carry = lcp[-1]
