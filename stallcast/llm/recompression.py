"""Common extensions in a sequence, from its run-length grammar.

Recompression shortens a sequence in turns: every run of one symbol becomes
one symbol, then neighbouring symbols become one where the first is in a
random half of the alphabet and the second in the other half.  Equal stretches
are shortened alike, ends aside, so two positions are compared by whole grammar
symbols: upwards while both stand at the start of a symbol, then down into the
first two symbols that differ.  That takes a few steps a level, and there are
about as many levels as the logarithm of the longest repeat.

All queries take each step together, as arrays.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd


@dataclasses.dataclass(frozen=True)
class Level:
    """One turn: ``symbols`` before it; ``starts`` has the place of the first
    of them in each symbol after it, and their number at the end; ``parents``
    has the symbol after it that each of them went into."""

    symbols: np.ndarray
    starts: np.ndarray
    parents: np.ndarray
    of_runs: bool

    def reversed(self) -> Level:
        size, parents = len(self.symbols), len(self.starts) - 1
        return Level(self.symbols[::-1], (size - self.starts)[::-1],
                     (parents - 1 - self.parents)[::-1], self.of_runs)


class Grammar:
    """Answers how far the sequence continues alike from two places.

    The first and the last symbol must occur nowhere else, so that no
    extension leaves the sequence."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        symbols, alphabet = _numbered(symbols)
        draws = np.random.default_rng(0)
        of_runs = True
        while alphabet < len(symbols):
            if of_runs:
                first = np.concatenate([[True], symbols[1:] != symbols[:-1]])
            else:
                left = (draws.random(alphabet) < 0.5)[symbols]
                first = np.concatenate([[True], ~left[:-1] | left[1:]])
            if not first.all():
                starts = np.append(np.flatnonzero(first), len(symbols))
                width = np.diff(starts)
                if of_runs:
                    content = symbols[starts[:-1]] * (width.max() + 1) + width
                else:
                    second = symbols[np.minimum(starts[:-1] + 1, len(symbols) - 1)] + 1
                    content = symbols[starts[:-1]] * (alphabet + 1) + np.where(width == 2, second, 0)
                self.levels.append(Level(symbols, starts, np.cumsum(first) - 1, of_runs))
                symbols, alphabet = _numbered(content)
            of_runs = not of_runs
        self.size = len(self.levels[0].symbols) if self.levels else len(symbols)
        self._mirror: list[Level] | None = None

    def after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal symbols from ``i`` and ``j`` on (i != j)."""
        return _extension(self.levels, i, j)

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal symbols right before ``i`` and ``j`` (i != j)."""
        if self._mirror is None:
            self._mirror = [level.reversed() for level in self.levels]
        return _extension(self._mirror, self.size - i, self.size - j)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Each value as its number among the distinct ones, and their count."""
    codes, distinct = pd.factorize(values)
    return codes.astype(np.int64), len(distinct)


def _step(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Symbols to pass together where a and b hold the same symbol: one, or
    the rest of the shorter run."""
    if not level.of_runs:
        return np.ones(len(a), np.int64)
    return np.minimum(level.starts[level.parents[a] + 1] - a, level.starts[level.parents[b] + 1] - b)


def _extension(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    query, a, b = np.arange(len(i)), i, j
    # Up: queries leave at the level where they meet different symbols.
    left = []
    for level in levels:
        inside = ((level.starts[level.parents[a]] != a) | (level.starts[level.parents[b]] != b))
        equal = inside & (level.symbols[a] == level.symbols[b])
        at = np.flatnonzero(equal)
        step = np.zeros(len(a), np.int64)
        step[at] = _step(level, a[at], b[at])
        a, b = a + step, b + step
        # After a step both stand at a start, unless one run was longer.
        done = (level.starts[level.parents[a]] != a) | (level.starts[level.parents[b]] != b)
        left.append((query[done], a[done], b[done]))
        query, a, b = query[~done], level.parents[a[~done]], level.parents[b[~done]]
    # Above the last level all symbols differ.  Down, into differing symbols.
    for level, (more, more_a, more_b) in zip(reversed(levels), reversed(left)):
        a, b = level.starts[a], level.starts[b]
        at = np.flatnonzero(level.symbols[a] == level.symbols[b])
        step = _step(level, a[at], b[at])
        a[at] += step
        b[at] += step
        query, a, b = (np.concatenate(p) for p in ((query, more), (a, more_a), (b, more_b)))
    result = np.empty(len(i), np.int64)
    result[query] = a - i[query]
    return result
