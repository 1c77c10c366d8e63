"""Exact dot products of integer columns, computed from popcounts of their bit planes."""

from __future__ import annotations

import numpy as np

_WORD_BITS = 64


def cross_products(values: np.ndarray) -> np.ndarray:
    """Return `values.T @ values` for a non-empty int64 matrix, as Python ints to avoid overflow.

    Each column is shifted to a minimum of 0, so it is unsigned and needs few bits. The dot product
    of two such columns is the sum, over their bit planes a and b, of 2**(a + b) * popcount(a AND b).
    """
    n_rows, n_columns = values.shape
    minimums = values.min(axis=0)
    planes = to_bit_planes((values - minimums).view(np.uint64))
    n_bits = len(planes)
    weights = np.array([1 << power for power in range(2 * n_bits - 1)], object)

    products = np.empty((n_columns, n_columns), object)
    for column in range(n_columns):
        bit_counts = np.zeros((len(weights), n_columns - column), np.int64)
        for bit, plane in enumerate(planes[:, column]):
            bit_counts[bit : bit + n_bits] += _popcounts(planes[:, column:] & plane)
        products[column, column:] = products[column:, column] = (
            weights @ bit_counts.astype(object)
        )

    shifts = minimums.astype(object)
    sums = weights[:n_bits] @ _popcounts(planes).astype(object)
    return products + np.outer(sums, shifts) + np.outer(shifts, sums + n_rows * shifts)


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack unsigned values into bit planes indexed by `[bit, column]`, with 64 rows per word."""
    columns = np.ascontiguousarray(
        np.pad(values, [(0, -len(values) % _WORD_BITS), (0, 0)]).T
    )
    masks = (
        np.uint64(1 << bit) for bit in range(max(int(values.max()).bit_length(), 1))
    )
    return np.stack(
        [np.packbits((columns & mask) != 0, axis=1).view(np.uint64) for mask in masks]
    )


def _popcounts(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int64)
