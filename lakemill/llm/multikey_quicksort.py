"""Multikey quicksort (Bentley and Sedgewick, 1997) for suffixes, using 8-byte keys."""

from __future__ import annotations

import numpy as np

from lakemill.llm.arrays import sliding_uint64_view, sizes_to_offsets


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    prefix_length: int,
    group_sizes: np.ndarray | None = None,
) -> np.ndarray:
    """Rank each suffix `data[start:]` by the number of others that are smaller in their first `prefix_length` bytes.

    Equal suffixes get equal ranks. `group_sizes` splits `starts` into consecutive groups that are already sorted
    relative to each other, so suffixes are only compared within a group.

    Each partition is split three ways by comparing the current key with a pivot, and suffixes equal to the pivot
    advance to their next key. Instead of recursing, each iteration splits all active partitions at once.
    """
    key_view = sliding_uint64_view(data, ">")
    last_key_offset = max(prefix_length - 8, 0)
    excess_bits = 8 * max(8 - prefix_length, 0)
    rng = np.random.default_rng(0)

    ranks, indices = np.empty(len(starts), np.int64), np.arange(len(starts))
    size = np.array([len(starts)]) if group_sizes is None else group_sizes
    rank, depth = sizes_to_offsets(size)[:-1], np.zeros(len(size), np.int64)
    while True:
        is_active = (size > 1) & (depth < prefix_length)
        if not is_active.all():
            is_active_suffix = np.repeat(is_active, size)
            ranks[indices.compress(~is_active_suffix)] = np.repeat(
                rank.compress(~is_active), size.compress(~is_active)
            )
            indices = indices.compress(is_active_suffix)
            size, rank, depth = (
                values.compress(is_active) for values in (size, rank, depth)
            )
        if not len(size):
            return ranks

        offsets = sizes_to_offsets(size)[:-1]
        keys = (
            key_view[
                starts[indices] + np.repeat(np.minimum(depth, last_key_offset), size)
            ]
            >> excess_bits
        )
        pivot = np.repeat(keys[offsets + (size * rng.random()).astype(np.int64)], size)
        below, above = keys < pivot, keys > pivot
        n_below = np.add.reduceat(below, offsets)
        n_above = np.add.reduceat(above, offsets)

        indices = np.concatenate(
            [indices.compress(mask) for mask in (below, ~(below | above), above)]
        )
        rank = np.concatenate([rank, rank + n_below, rank + size - n_above])
        size = np.concatenate([n_below, size - n_below - n_above, n_above])
        depth = np.concatenate([depth, depth + 8, depth])
