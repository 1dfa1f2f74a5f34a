"""Remove every occurrence of long repeated word sequences using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The corpus serves as its own reference and is partitioned into blocks, each indexed by a suffix array. Each passage
is parsed greedily against the only block that can contain its long factors, which is equivalent to parsing it against
every block. A factor's source may be any position except the one being parsed.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.llm.repeats import PassageBlock, WindowDeduplicator
from rekindle.llm.suffixes import sort_suffixes
from rekindle.llm.units import Spans, WordSequences, lengths_to_offsets


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 35, block_passages: int = 2000
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts elsewhere in the corpus.

    Words are split on ASCII whitespace and compared exactly. Repeats within a document count, all occurrences are
    removed, and matching uses the original input. ``block_passages`` controls the reference block size and does not
    affect the result.

    Returns one row per document: ``doc_id``, ``n_words``, the maximal removed ``spans`` (word offsets, end exclusive)
    and the ``kept`` words joined by single spaces. Null text has no words, and texts are never truncated.
    Rows with a null id are dropped, duplicate ids keep the greatest text, other columns are ignored, and empty input
    returns no rows.
    """
    deduplicated = WindowDeduplicator(
        WordSequences, min_words, _inside_long_factor, block_passages
    ).remove(docs)
    return deduplicated.withColumnRenamed("size", "n_words").withColumn(
        "kept", F.col("kept").cast("string")
    )


class ReferenceIndex:
    """Suffix array index for looking up the longest factor starting at any window of a block."""

    def __init__(self, block: PassageBlock):
        self._suffixes = sort_suffixes(block)
        self._ranks = np.argsort(self._suffixes.order)
        self._has_twin = np.repeat(block.copies > 1, block.windows)

    def longest_factors(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest factor at each position.

        The best match is an adjacent suffix in sorted order, or the suffix itself if its passage has duplicates.
        """
        ranks = self._ranks[positions]
        adjacent_lcp = np.maximum(
            self._suffixes.common[ranks], self._suffixes.common[ranks + 1]
        )
        return np.where(
            self._has_twin[positions], self._suffixes.lengths[positions], adjacent_lcp
        )


def factorize_passages(block: PassageBlock) -> tuple[np.ndarray, np.ndarray]:
    """Factorize all passages in one vectorized loop and return each long factor's first window and length in words.

    A plain greedy parse would miss a repeat that starts inside one factor and extends past its end, so after each
    factor, parsing resumes at the first window that crosses its boundary.
    """
    reference = ReferenceIndex(block)
    bounds = lengths_to_offsets(block.windows)
    cursors, ends = bounds[:-1], bounds[1:]
    starts, lengths = [], []
    while len(cursors):
        match_lengths = reference.longest_factors(cursors)
        starts.append(cursors[match_lengths >= block.window])
        lengths.append(match_lengths[match_lengths >= block.window])
        cursors = cursors + np.maximum(match_lengths - block.window + 1, 1)
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    return np.concatenate(starts), np.concatenate(lengths)


def _inside_long_factor(block: PassageBlock) -> np.ndarray:
    starts, lengths = factorize_passages(block)
    return ~Spans(
        lengths_to_offsets(block.windows), starts, starts + lengths - block.window + 1
    ).outside()
