"""Deduplicate long byte strings using longest-previous-factor (LPF) arrays, keeping the first occurrence.

A suffix's longest earlier match is one of two candidates: among the suffixes that start earlier in the corpus, its
nearest predecessor or its nearest successor in suffix order (Crochemore and Ilie, 2008).
"""

import numpy as np
from pyspark.sql import DataFrame

from rekindle.llm.repeats import PassageBlock, WindowDeduplicator
from rekindle.llm.suffixes import SuffixArray, sort_suffixes
from rekindle.llm.units import ByteSequences


def remove_later_copies(
    docs: DataFrame, min_bytes: int = 100, block_passages: int = 2000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Corpus order is by ``doc_id``, then by offset. Occurrences may overlap, never span documents, and are matched on
    the original input. ``block_passages`` controls the suffix array size and does not affect the result.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end exclusive)
    and the ``kept`` bytes, which are binary because a span boundary may split a character. Null text is treated as
    empty, and texts are never truncated. Rows with a null id are dropped, duplicate ids keep the greatest text, other
    columns are ignored, and empty input returns no rows.
    """
    deduplicator = WindowDeduplicator(
        ByteSequences, min_bytes, _has_earlier_occurrence, block_passages
    )
    return deduplicator.remove(docs).withColumnRenamed("size", "n_bytes")


def longest_previous_factors(suffixes: SuffixArray) -> np.ndarray:
    """Return, for each suffix in corpus order, the length of the longest prefix it shares with an earlier suffix."""
    left_lcp = _lcp_with_previous_smaller(suffixes.order, suffixes.common[:-1])
    right_lcp = _lcp_with_previous_smaller(
        suffixes.order[::-1], suffixes.common[:0:-1]
    )[::-1]
    lpf = np.empty(len(suffixes.order), np.int64)
    lpf[suffixes.order] = np.maximum(left_lcp, right_lcp)
    return lpf


def _has_earlier_occurrence(block: PassageBlock) -> np.ndarray:
    return longest_previous_factors(sort_suffixes(block)) >= block.window


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each rank's LCP length with the nearest preceding rank that has a smaller position, or 0 if none.

    Uses vectorized pointer jumping, tracking the minimum longest common prefix (LCP) over the skipped ranks.
    """
    previous = np.arange(-1, len(positions) - 1)
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (min_lcp[active] > 0) & (positions[previous[active]] > positions[active])
        ]
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
    return min_lcp
