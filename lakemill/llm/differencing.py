"""Bin packing of items into windows using multiway differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Sequence
from typing import NamedTuple

# A window's load (total item length) and its item indices.
Window = tuple[int, list[int]]

# A window is considered full if at most this fraction of its capacity is unused.
MAX_PADDING_RATIO = 1 / 64


class ItemSlice(NamedTuple):
    """A slice of an item, covering `length` units from offset `start`."""

    item: int
    start: int
    length: int


def balance_windows(
    lengths: Sequence[int], items: Sequence[int], num_windows: int
) -> list[Window]:
    """Partition `items` (one or more indices into `lengths`) into at most `num_windows` windows of nearly equal load.

    Each item starts as its own partial partition. The two partitions with the largest imbalance are repeatedly
    merged, pairing the heavy windows of one with the light windows of the other, until one remains. A partition
    stores only its non-empty windows, in ascending order of load.
    """
    heap = [(-lengths[item], item, [(lengths[item], [item])]) for item in items]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, larger), (_, _, smaller) = heapq.heappop(heap), heap[0]
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # Each partition's heaviest windows pair with the other's empty ones, so only the lightest need merging.
        num_merges = len(larger) + len(smaller) - num_windows
        if num_merges > 0:
            window_pairs = zip(larger[:num_merges], reversed(smaller[:num_merges]))
            smaller[:num_merges] = [
                (light[0] + heavy[0], light[1] + heavy[1])
                for light, heavy in window_pairs
            ]
            del larger[:num_merges]
        for window in smaller:
            insort(larger, window)
        imbalance = larger[-1][0] - (larger[0][0] if len(larger) == num_windows else 0)
        heapq.heapreplace(heap, (-imbalance, tiebreaker, larger))
    return heap[0][2]


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into a small number of windows of size `capacity` and return the item indices in each window.

    Lengths must be between 1 and `capacity`. Starts from the lower bound on the window count. If any window
    overflows, the full windows are finalized and the remaining items are rebalanced with additional windows.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")
    full_windows: list[list[int]] = []
    items = list(range(len(lengths)))
    num_windows = -(-sum(lengths) // capacity)
    while items:
        windows = balance_windows(lengths, items, num_windows)
        if windows[-1][0] <= capacity:
            return full_windows + [window_items for _, window_items in windows]
        items = []
        for load, window_items in windows:
            if capacity * (1 - MAX_PADDING_RATIO) <= load <= capacity:
                full_windows.append(window_items)
                num_windows -= 1
            else:
                items += window_items
        num_windows += 1 + num_windows // 256
    return full_windows


def pack_windows_with_splitting(
    lengths: Sequence[int], capacity: int, max_padding_ratio: float
) -> list[list[ItemSlice]]:
    """Pack like `pack_windows`, but allow splitting items in windows whose unused fraction exceeds `max_padding_ratio`.

    Halves the longest slice in each underfilled window and repacks those windows, for as long as the count drops.
    """

    def pack_slices(parts: list[ItemSlice]) -> list[list[ItemSlice]]:
        return [
            [parts[i] for i in window]
            for window in pack_windows([part.length for part in parts], capacity)
        ]

    full_windows = []
    windows = pack_slices(
        [ItemSlice(item, 0, length) for item, length in enumerate(lengths)]
    )
    while True:
        underfilled_windows, to_repack = [], []
        for window in windows:
            if sum(part.length for part in window) >= capacity * (
                1 - max_padding_ratio
            ):
                full_windows.append(window)
                continue
            underfilled_windows.append(window)
            *others, (item, start, length) = sorted(
                window, key=lambda part: part.length
            )
            to_repack += [
                *others,
                ItemSlice(item, start, length // 2),
                ItemSlice(item, start + length // 2, length - length // 2),
            ]
        windows = pack_slices([part for part in to_repack if part.length])
        if len(windows) >= len(underfilled_windows):
            return full_windows + underfilled_windows
