"""Finite-capacity scheduling for machines that follow a weekly calendar and run one operation at a time.

Clock times are whole seconds since 00:00 on a reference Monday. Working time counts only the seconds within a
machine's working hours, so an operation that pauses between shifts is one contiguous interval in working time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from operator import itemgetter

import numpy as np

SECONDS_PER_HOUR = 3600
HOURS_PER_WEEK = 168

# Sentinel end, in working time, for a machine's final, unbounded free interval.
INFINITE_TIME = 1 << 62


class FreeIntervals:
    """Sorted free intervals (gaps) in working time.

    Gaps are stored in blocks with a cached maximum length, so searches skip the many short gaps of a busy machine.
    """

    _BLOCK_SIZE = 32

    def __init__(self) -> None:
        self._blocks: list[list[tuple[int, int]]] = [[]]
        self._longest = np.zeros(1, np.int64)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return chain.from_iterable(self._blocks)

    def append(self, start: int, end: int) -> None:
        """Append a gap, which must come after all existing gaps."""
        self._replace_block(len(self._blocks) - 1, [*self._blocks[-1], (start, end)])

    def first_fit(self, earliest_start: int, duration: int) -> int:
        """Return the start of the first free slot of `duration` seconds at or after `earliest_start`."""
        block_index = self._first_block_reaching(earliest_start + duration)
        while True:
            for start, end in self._blocks[block_index]:
                if end - duration >= start and end - duration >= earliest_start:
                    return max(start, earliest_start)
            block_index += 1 + int(
                np.argmax(self._longest[block_index + 1 :] >= duration)
            )

    def occupy(self, slot_start: int, duration: int) -> None:
        """Reserve `duration` seconds starting at `slot_start`. The slot must be free."""
        block_index = self._first_block_reaching(slot_start + duration)
        gaps = self._blocks[block_index]
        i = bisect_left(gaps, slot_start + duration, key=itemgetter(1))
        remainders = [
            (start, end)
            for start, end in (
                (gaps[i][0], slot_start),
                (slot_start + duration, gaps[i][1]),
            )
            if start < end
        ]
        self._replace_block(block_index, gaps[:i] + remainders + gaps[i + 1 :])

    def _first_block_reaching(self, time: int) -> int:
        return bisect_left(self._blocks, time, key=lambda gaps: gaps[-1][1])

    def _replace_block(self, block_index: int, gaps: list[tuple[int, int]]) -> None:
        size = self._BLOCK_SIZE * (1 if len(gaps) == 2 * self._BLOCK_SIZE else 2)
        new_blocks = [
            gaps[offset : offset + size] for offset in range(0, len(gaps), size)
        ]
        max_lengths = np.array(
            [max(end - start for start, end in block) for block in new_blocks], np.int64
        )
        self._blocks[block_index : block_index + 1] = new_blocks
        if len(new_blocks) == 1:
            self._longest[block_index] = max_lengths[0]
        else:
            self._longest = np.concatenate(
                [
                    self._longest[:block_index],
                    max_lengths,
                    self._longest[block_index + 1 :],
                ]
            )


@dataclass
class Machine:
    """A machine's weekly working hours and free intervals. `week_hours` must be distinct and sorted ascending."""

    machine_id: int
    week_hours: list[int]
    gaps: FreeIntervals = field(default_factory=FreeIntervals)

    def worked_before(self, time: int) -> int:
        """Convert a clock time to elapsed working time."""
        weeks, second = divmod(time, HOURS_PER_WEEK * SECONDS_PER_HOUR)
        hours = bisect_left(self.week_hours, second // SECONDS_PER_HOUR)
        is_working = self.week_hours[hours : hours + 1] == [second // SECONDS_PER_HOUR]
        return (weeks * len(self.week_hours) + hours) * SECONDS_PER_HOUR + (
            second % SECONDS_PER_HOUR if is_working else 0
        )

    def clock_time(self, working_time: int) -> int:
        """Return the clock time at which the next working second starts once `working_time` has elapsed."""
        weeks, hours = divmod(working_time // SECONDS_PER_HOUR, len(self.week_hours))
        return (
            weeks * HOURS_PER_WEEK + self.week_hours[hours]
        ) * SECONDS_PER_HOUR + working_time % SECONDS_PER_HOUR


def book_earliest_slot(
    machines: Iterable[Machine], release_time: int, duration: int
) -> tuple[int, int, int]:
    """Book the earliest-starting slot, breaking ties by end time, and return `(machine_id, start, end)`."""
    candidates = []
    for machine in machines:
        slot_start = machine.gaps.first_fit(
            machine.worked_before(release_time), duration
        )
        clock_interval = (
            machine.clock_time(slot_start),
            machine.clock_time(slot_start + duration - 1) + 1,
        )
        candidates.append(
            (*clock_interval, machine.machine_id, machine.gaps, slot_start)
        )
    start, end, machine_id, gaps, slot_start = min(candidates)
    gaps.occupy(slot_start, duration)
    return machine_id, start, end
