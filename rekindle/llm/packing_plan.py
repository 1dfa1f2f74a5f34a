"""Build a sequence packing plan from a histogram of piece lengths.

Each pattern is applied as many times as the counts allow, so the running time and plan size depend on the sequence
capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` sequences: ``pieces[length]`` pieces of each length and ``gap`` unused tokens."""

    pieces: Counter
    repeats: int
    gap: int = 0


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly where possible, longest pieces first, then pack the rest with best-fit decreasing.

    No two pieces longer than half the capacity can share a sequence. These are placed first, each paired with the
    longest piece that fits, before the shorter pieces are combined with each other.
    """
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    pool, patterns = PiecePool(counts, capacity), []
    long_lengths = [length for length in counts if 2 * length > capacity]
    for first_lengths, fill in (
        (long_lengths, _fill_with_single_complement),
        (long_lengths, _fill_greedily),
        (counts, _fill_exactly),
    ):
        for length in sorted(first_lengths, reverse=True):
            while pool.counts[length] and (pieces := fill(pool, length, capacity)):
                patterns.append(
                    PackingPattern(
                        pieces, pool.consume(pieces), capacity - sum(pieces.elements())
                    )
                )
    return patterns + _pack_best_fit_decreasing(pool.counts, capacity)


class PiecePool:
    """Tracks unassigned pieces and indexes the sums of one, two and three available lengths.

    ``_ways[k][total]`` counts the ordered ways to write ``total`` as a sum of ``k`` available lengths. The sum is the
    array index, so a single lookup shows whether a gap has a complement.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def repeats(self, pieces: Counter) -> int:
        """Return the number of complete sets of ``pieces`` available in the pool."""
        return min(
            int(self.counts[length]) // needed for length, needed in pieces.items()
        )

    def complete(self, selected: Counter, gap: int, most: int = 3) -> Counter | None:
        """Return ``selected`` plus the fewest available pieces (up to ``most``) that sum to ``gap``, or None."""
        candidates = (
            selected + Counter(lengths)
            for num_pieces in range(most + 1)
            for lengths in self._sums(num_pieces, gap, gap)
        )
        return next(filter(self.repeats, candidates), None)

    def longest(self, selected: Counter, max_length: int) -> int:
        """Return the longest length up to ``max_length`` still available after reserving ``selected``, or 0."""
        return next(
            (
                length
                for length in range(max_length, 0, -1)
                if self.counts[length] > selected[length]
            ),
            0,
        )

    def consume(self, pieces: Counter) -> int:
        """Remove as many complete sets of ``pieces`` as possible and return the number of sets removed."""
        repeats = self.repeats(pieces)
        for length, needed in pieces.items():
            self.counts[length] -= needed * repeats
            if not self.counts[length]:
                self._unindex(length)
        return repeats

    def _sums(
        self, num_pieces: int, total: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield descending lengths that sum to ``total``, even splits first to save short pieces for small gaps."""
        if not self._ways[num_pieces][total]:
            return
        if num_pieces == 0:
            yield ()
            return
        candidates = np.arange(-(-total // num_pieces), min(total, max_length) + 1)
        for first in candidates[
            self._ways[1][candidates] * self._ways[num_pieces - 1][total - candidates]
            > 0
        ].tolist():
            yield from (
                (first, *rest)
                for rest in self._sums(num_pieces - 1, total - first, first)
            )

    def _unindex(self, length: int) -> None:
        """Subtract the sums that use ``length`` one, two or three times from the index, using the binomial theorem."""
        for num_pieces, coefficients in enumerate([(1,), (2, 1), (3, 3, 1)], start=1):
            for uses, coefficient in enumerate(coefficients, start=1):
                affected = self._ways[num_pieces][uses * length :]
                affected -= coefficient * self._ways[num_pieces - uses][: len(affected)]


def _fill_with_single_complement(
    pool: PiecePool, first_length: int, capacity: int
) -> Counter | None:
    return pool.complete(Counter([first_length]), capacity - first_length, most=1)


def _fill_greedily(pool: PiecePool, first_length: int, capacity: int) -> Counter:
    """Start with ``first_length`` and add the longest pieces that fit until the remaining gap can be filled exactly."""
    selected = Counter([first_length])
    gap = capacity - first_length
    while longest := pool.longest(selected, gap):
        selected[longest] += 1
        gap -= longest
        if pieces := pool.complete(selected, gap):
            return pieces
    return selected


def _fill_exactly(pool: PiecePool, first_length: int, capacity: int) -> Counter | None:
    """Return a full sequence containing ``first_length``, or None if none is found.

    The longest remaining piece is added while the gap is too wide for three pieces.
    """
    selected = Counter([first_length])
    gap = capacity - first_length
    while not (pieces := pool.complete(selected, gap)):
        longest = pool.longest(selected, min(first_length, gap))
        if not longest or gap <= 2 * longest:
            return None
        selected[longest] += 1
        gap -= longest
    return pieces


def _pack_best_fit_decreasing(
    counts: np.ndarray, capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with room. Identical sequences are updated in bulk."""
    by_gap, patterns = attrgetter("gap"), []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_idx = bisect_left(patterns, length, key=by_gap)
            best_fit = (
                patterns.pop(best_idx)
                if best_idx < len(patterns)
                else PackingPattern(Counter(), remaining, capacity)
            )
            per_sequence = min(best_fit.gap // length, remaining)
            num_sequences = min(best_fit.repeats, remaining // per_sequence)
            updated = PackingPattern(
                best_fit.pieces + Counter({length: per_sequence}),
                num_sequences,
                best_fit.gap - per_sequence * length,
            )
            insort(patterns, updated, key=by_gap)
            if best_fit.pieces and num_sequences < best_fit.repeats:
                insort(
                    patterns,
                    PackingPattern(
                        best_fit.pieces, best_fit.repeats - num_sequences, best_fit.gap
                    ),
                    key=by_gap,
                )
            remaining -= num_sequences * per_sequence
    return patterns
