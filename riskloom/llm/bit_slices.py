"""Bit-sliced arithmetic: one bitmap per bit position, so each machine word covers 64 rows.

A bit-sliced number is an array whose first axis indexes the bits, least significant first, and
whose last axis indexes the words of the bitmap.
"""

from dataclasses import dataclass

import numpy as np

_WORDS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class BitSlicedIndex:
    """Integer vectors stored as offsets from ``base``, in slices of shape (bits, dims, words)."""

    slices: np.ndarray
    base: int

    @classmethod
    def of(cls, vectors: np.ndarray) -> "BitSlicedIndex":
        base = vectors.min()
        shifted = (vectors - base).view(np.uint64).T
        bit_positions = range(max(int(shifted.max()).bit_length(), 1))
        slices = np.stack(
            [_pack_bits((shifted >> bit) & 1 == 1) for bit in bit_positions]
        )
        return cls(slices, int(base))

    @property
    def queries_at_once(self) -> int:
        """Query batch size that keeps the working arrays of :meth:`top` in the CPU cache."""
        return max(2 * _WORDS_PER_CHUNK // self.slices.size, 1)

    def top(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's top ``k`` eligible rows by inner product; ties go to earlier rows.

        Returns the query index, row index and exact inner product (a Python integer) of every hit.
        """
        sums = self._weighted_sums(queries)
        accepted, candidates = _select_top_k(sums, _pack_bits(eligible), k)
        tied = _unpack_bits(candidates)
        remaining = k - _popcount(accepted)
        query, row = np.nonzero(
            _unpack_bits(accepted) | tied & (np.cumsum(tied, axis=1) <= remaining)
        )

        bits = (sums[:, query, row // 64] >> (row % 64).astype(np.uint64)) & 1
        place_values = np.array([1 << bit for bit in range(len(sums))], object)
        weights = queries.astype(object)
        complement_offsets = np.minimum(weights, 0).sum(axis=1) * (
            (1 << len(self.slices)) - 1
        )
        score_offsets = weights.sum(axis=1) * self.base + complement_offsets
        return query, row, place_values @ bits.astype(object) + score_offsets[query]

    def _weighted_sums(self, queries: np.ndarray) -> np.ndarray:
        """Compute inner products by shift-and-add, up to a constant offset per query.

        Each bit of the weights selects the dimensions to add at that shift. A negative weight
        selects the bitwise complement, which differs from the negated value by a constant.
        """
        num_dims = self.slices.shape[1]
        zeros = np.zeros_like(self.slices[:, :1])
        terms = np.concatenate([self.slices, ~self.slices, zeros], axis=1)
        term_indices = np.arange(num_dims) + num_dims * (queries < 0)
        magnitudes = np.abs(queries).view(np.uint64)
        total = np.zeros((1, len(queries), self.slices.shape[2]), np.uint64)
        for shift in range(int(magnitudes.max()).bit_length()):
            is_set = (magnitudes >> shift) & 1 == 1
            selected = np.sort(np.where(is_set, term_indices, 2 * num_dims), axis=1)
            addend = _pairwise_sum(
                terms.take(selected.T[: max(is_set.sum(axis=1).max(), 1)], axis=1)
            )
            width = max(len(total) - shift, len(addend))
            high_bits = _ripple_carry_add(
                _zero_extend(total[shift:], width), _zero_extend(addend, width)
            )
            total = np.concatenate([total[:shift], high_bits])
        return total


def _ripple_carry_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers of equal shape with a ripple-carry adder."""
    total = np.empty((len(a) + 1, *a.shape[1:]), np.uint64)
    carry = total[-1]
    carry[:] = 0
    for bit, (x, y) in enumerate(zip(a, b)):
        half_sum = x ^ y
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= x & y
    return total


def _pairwise_sum(terms: np.ndarray) -> np.ndarray:
    """Sum bit-sliced numbers over the second axis by pairwise reduction."""
    while terms.shape[1] > 1:
        half, odd = divmod(terms.shape[1], 2)
        summed = _ripple_carry_add(terms[:, :half], terms[:, half : 2 * half])
        terms = (
            np.hstack([summed, _zero_extend(terms[:, -1:], len(summed))])
            if odd
            else summed
        )
    return terms[:, 0]


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of confirmed top-``k`` rows and ties at the cutoff, scanning from the MSB."""
    accepted = np.zeros_like(candidates)
    for bit_slice in sums[::-1]:
        higher = candidates & bit_slice
        within_k = _popcount(accepted | higher) <= k
        accepted = np.where(within_k, accepted | higher, accepted)
        candidates = np.where(within_k, candidates & ~bit_slice, higher)
    return accepted, candidates


def _zero_extend(number: np.ndarray, width: int) -> np.ndarray:
    return np.concatenate(
        [number, np.zeros((width - len(number), *number.shape[1:]), np.uint64)]
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))))
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64, keepdims=True)
