"""A run-length index of short byte strings that tells where long matches occur first.

The strings' Burrows-Wheeler transform lists, for all their suffixes in sorted
order, the byte before each.  In repetitive text it consists of few long runs of
equal bytes, and only the runs are kept.  Runs are also cut where the first LONG
bytes of the sorted suffixes change, and each holds a sample: the smallest owner of
a string with those bytes.  A string is then streamed backwards through the index,
and at every position the run it passes tells who has the same LONG bytes.
"""

from __future__ import annotations

import numpy as np

#: Bytes that two strings must share to match.
LONG = 50


class RunIndex:
    """Index of distinct strings, each followed by a byte 0 in ``text`` (bytes are shifted up by one), with their owners."""

    def __init__(self, text: np.ndarray, ends: np.ndarray, owners: np.ndarray):
        n = len(text)
        place = np.arange(n)
        end = np.repeat(ends, np.diff(ends, prepend=-1))

        def after(values: np.ndarray, step: int) -> np.ndarray:
            """Each position's value ``step`` further on, or 0 beyond its string."""
            return np.where(place + step <= end, values[np.minimum(place + step, n - 1)], 0)

        packed = text.astype(np.int64)
        for step in range(1, 7):
            packed = packed << 9 | after(text, step)
        rank, depth = np.unique(packed, return_inverse=True)[1] + 1, 7
        longest = int(np.diff(ends, prepend=-1).max())
        same = None
        while True:
            if depth == 28:
                # The ranks of two overlapping stretches of 28 bytes tell those of LONG bytes apart.
                same = (rank, after(rank, LONG - 28))
            if depth >= longest and same is not None:
                break
            rank, depth = np.unique(rank * (n + 2) + after(rank, depth), return_inverse=True)[1] + 1, depth * 2
        # Suffixes that are equal to their string's end stay in the order of the strings.
        order = np.argsort(rank, kind="stable")
        before = text[order - 1]
        before[np.isin(order, np.concatenate(([0], ends[:-1] + 1)))] = 0
        turns = (np.diff(before) != 0) | (np.diff(same[0][order]) != 0) | (np.diff(same[1][order]) != 0)
        starts = np.concatenate(([0], np.flatnonzero(turns) + 1))
        heads, sizes = before[starts], np.diff(np.append(starts, n))
        # A run's rows go, in order, to the rows of suffixes that start with its byte.
        by_byte = np.argsort(heads, kind="stable")
        target = np.empty(len(starts), np.int64)
        target[by_byte] = np.cumsum(sizes[by_byte]) - sizes[by_byte]
        matches = np.concatenate(([True], (np.diff(same[0][order]) != 0) | (np.diff(same[1][order]) != 0)))
        owner = np.repeat(owners, np.diff(ends, prepend=-1))[order]
        least = np.minimum.reduceat(owner, np.flatnonzero(matches))
        self.starts, self.shift, self.sample = starts, target - starts, least[(np.cumsum(matches) - 1)[starts]]
        self.lengths = np.diff(ends, prepend=-1) - 1

    def first_owners(self) -> np.ndarray:
        """For each string and each of its positions followed by LONG bytes, the smallest owner of the same bytes.

        Rows are strings, columns positions; columns past a string's last such
        position hold the largest integer.
        """
        widest = max(0, int(self.lengths.max(initial=0)) - LONG + 1)
        found = np.full((len(self.lengths), widest), np.iinfo(np.int64).max)
        row, run = np.arange(len(self.lengths)), None  # the suffixes that are empty sort first, by string
        live = np.arange(len(self.lengths))
        for size in range(1, int(self.lengths.max(initial=0)) + 1):
            longer = self.lengths[live] >= size
            live, row = live[longer], row[longer]
            run = np.searchsorted(self.starts, row, side="right") - 1 if run is None else run[longer]
            row = row + self.shift[run]
            run = np.searchsorted(self.starts, row, side="right") - 1
            if size >= LONG:
                found[live, self.lengths[live] - size] = self.sample[run]
        return found
