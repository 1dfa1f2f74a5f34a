"""Suffix array construction for a block of passages."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rekindle.llm.repeats import PassageBlock
from rekindle.llm.units import expand_runs


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array over window start positions, numbered in corpus order. Each suffix runs to the end of its passage.

    ``order`` holds the suffix indices in sorted order. ``common[r]`` is the length of the longest common prefix (LCP)
    of ranks ``r - 1`` and ``r``, padded with 0 at both ends. ``lengths`` holds the length of each suffix.
    """

    order: np.ndarray
    common: np.ndarray
    lengths: np.ndarray


def sort_suffixes(block: PassageBlock) -> SuffixArray:
    """Build the suffix array. Passages are shorter than two windows, so suffixes can be sorted as fixed-width keys."""
    symbols = block.units.symbols()
    passage_lengths = np.diff(block.units.bounds)
    width = int(passage_lengths.max())
    padded = np.zeros(
        (len(passage_lengths), width + block.windows.max()), symbols.dtype
    )
    padded[np.arange(padded.shape[1]) < passage_lengths[:, None]] = symbols
    passage_idx, offset = expand_runs(block.windows)
    suffixes = sliding_window_view(padded, width, axis=1)
    lengths = passage_lengths[passage_idx] - offset
    order = np.argsort(
        suffixes[passage_idx, offset].view(f"S{width * symbols.itemsize}").ravel()
    )
    sorted_suffixes = suffixes[passage_idx[order], offset[order]]
    mismatches = np.ones((len(order) - 1, width + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[:, :width])
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[order[1:]], lengths[order[:-1]])
    )
    return SuffixArray(order, np.concatenate([[0], lcp, [0]]), lengths)
