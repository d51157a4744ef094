"""A run-length compressed Burrows-Wheeler index that finds repeats inside a collection.

The index keeps the transform as runs of equal characters, with one step of the
backward walk per run, and a sample for every stretch of suffixes that share their
first ``least`` bytes: where that string occurs first.  Walking the collection through
the index yields, for every position, whether a match of at least ``least`` bytes
starts earlier.
"""

from __future__ import annotations

import numpy as np

SYMBOL_BITS, PACKED_SYMBOLS = 9, 7


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of the keys, from 1."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
    return ranks


class RunLengthIndex:
    """Index of byte strings given in order of their place in the corpus."""

    def __init__(self, strings: list[bytes], least: int):
        self.least = least
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.ends = np.cumsum(self.lengths + 1) - 1
        symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
        symbols[self.ends] = 0
        size = len(symbols)
        places = np.arange(size)
        left = np.repeat(self.ends, self.lengths + 1) - places

        def ahead(values: np.ndarray, by: int) -> np.ndarray:
            """Values ``by`` places further on in the same string, 0 beyond its end."""
            moved = np.zeros(size, np.int64)
            moved[:size - by] = values[by:]
            return np.where(left >= by, moved, 0)

        keys = np.zeros(size, np.int64)
        for k in range(PACKED_SYMBOLS):
            keys = keys << SYMBOL_BITS | ahead(symbols, k)
        ranks, width, halfway = _ranks(keys), PACKED_SYMBOLS, None
        while width <= int(self.lengths.max(initial=0)) or halfway is None:
            if 2 * width > least and halfway is None:
                halfway = ranks * (size + 1) + ahead(ranks, least - width)
            ranks = _ranks(ranks * (size + 1) + ahead(ranks, width))
            width *= 2
        suffixes = np.argsort(ranks * size + places)

        transform = symbols[suffixes - 1]
        self.run_starts = np.flatnonzero(np.concatenate(([True], transform[1:] != transform[:-1])))
        run_lengths = np.diff(np.append(self.run_starts, size))
        by_symbol = np.argsort(transform[self.run_starts], kind="stable")
        self.run_targets = np.empty(len(by_symbol), np.int64)
        self.run_targets[by_symbol] = np.cumsum(run_lengths[by_symbol]) - run_lengths[by_symbol]

        opening, long_enough = halfway[suffixes], left[suffixes] >= least
        same = np.concatenate(([False], (opening[1:] == opening[:-1]) & long_enough[1:] & long_enough[:-1], [False]))
        first = ~same[:-1] & same[1:]
        self.repeat_starts = np.flatnonzero(first)
        self.repeat_ends = np.flatnonzero(same[:-1] & ~same[1:]) + 1
        smallest = np.minimum.reduceat(suffixes, np.flatnonzero(~same[:-1])) if size else suffixes
        self.first_places = smallest[first[~same[:-1]]]

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """``(string, offset)`` of every position from which ``least`` bytes also occur earlier.

        All strings are read backwards side by side, one symbol per step.
        """
        alive = np.arange(len(self.lengths))
        rows, found = alive.copy(), [(alive[:0], alive[:0])]
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            keep = self.lengths[alive] >= step
            alive, rows = alive[keep], rows[keep]
            run = np.searchsorted(self.run_starts, rows, "right") - 1
            rows = self.run_targets[run] + rows - self.run_starts[run]
            if step >= self.least and len(self.repeat_starts):
                stretch = np.searchsorted(self.repeat_starts, rows, "right") - 1
                inside = (stretch >= 0) & (rows < self.repeat_ends[stretch])
                later = inside & (self.first_places[stretch] != self.ends[alive] - step)
                found.append((alive[later], self.lengths[alive[later]] - step))
        strings, offsets = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((offsets, strings))
        return strings[order], offsets[order]
