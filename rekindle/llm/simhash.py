"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002) and a binary trie self-join.

Only distinct fingerprints are searched, so exact duplicates add no search cost. To distribute the search, the 64 bits
are split into ``max_distance + 2`` blocks, so near-duplicates match on at least two blocks (Manku et al., 2007). Each
pair of blocks defines the bit order of one trie, and each value of those blocks is a *subtrie* that is self-joined.
A subtrie too large for one task is split into slices, and slice pairs are pruned like any other pair of nodes.
Each task emits a spanning forest of the edges it finds rather than all pairs.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.llm.corpus import deduplicate_documents, get_deduplicated_texts
from rekindle.llm.hamming_trie import BinaryTrie, find_component_roots
from rekindle.llm.units import (
    WordSequences,
    lengths_to_offsets,
    list_array,
    slices,
    expand_runs,
)
from rekindle.operators.components import connected_components
from rekindle.operators.joins import lookup_join
from rekindle.sources.folders import write_scratch_table

_SEED = 42
_EDGE_SCHEMA = "one long, other long"
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    task_codes: int = 20_000,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (smallest id in its component).

    Fingerprints within Hamming distance ``max_distance`` are connected, and connectivity is transitive.
    ``task_codes`` controls the trie size per task and does not affect the result.

    Texts are never truncated. Null texts and texts without words have fingerprint 0 and are matched like any other.
    Rows with a null id are dropped, duplicate ids keep the greatest text, other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be from 0 to 62")
    fingerprints = get_deduplicated_texts(docs).select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = write_scratch_table(fingerprints, "fingerprints")
    nodes = write_scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    components = connected_components(
        build_fingerprint_edges(nodes, max_distance, task_codes)
    )
    component_lookup = nodes.join(components, "node", "left")
    component_lookup = component_lookup.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return lookup_join(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_components`` group, preserving all columns."""
    representatives = simhash_components(docs, shingle_words, max_distance).filter(
        F.col("doc_id") == F.col("component_id")
    )
    deduplicated = deduplicate_documents(docs).join(
        representatives.select("doc_id"), "doc_id", "left_semi"
    )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a long: a bit is set if it is set in more than half of the XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words (or all words, if there are fewer), ASCII-lowercased and joined
    by spaces. Repeated shingles count once per occurrence.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices(texts):
                yield pa.array(
                    _compute_fingerprints(
                        WordSequences(pc.ascii_lower(texts[batch_slice])), shingle_words
                    )
                )

    return F.arrow_udf(fingerprint_batches, "long")(text)


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, task_codes: int
) -> DataFrame:
    """Return ``node`` edges that give the same components as linking all distinct fingerprints within ``max_distance``."""
    blocks = [
        sum(1 << bit for bit in bits.tolist())
        for bits in np.array_split(np.arange(64), max_distance + 2)
    ]
    masks = (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    subtrie_keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    entries = nodes.select(
        "fingerprint", "node", F.explode(F.array(*subtrie_keys)).alias("subtrie")
    )
    subtrie_sizes = (
        entries.groupBy("subtrie")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    entries = write_scratch_table(
        lookup_join(entries, subtrie_sizes, "subtrie"), "subtries"
    )
    num_entries, max_subtrie_size = entries.agg(F.count("*"), F.max("size")).first()

    small_subtries = entries.filter(F.col("size") <= task_codes)
    num_tasks = max(
        num_entries // task_codes + 1,
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bucketed = small_subtries.withColumn("task", F.pmod("subtrie", F.lit(num_tasks)))
    edges = bucketed.groupBy("task").applyInArrow(
        _make_trie_join("subtrie", max_distance), _EDGE_SCHEMA
    )
    if (max_subtrie_size or 0) > task_codes:
        pair_entries = _explode_slice_pairs(
            entries.filter(F.col("size") > task_codes), max_distance, task_codes
        )
        edges = edges.union(
            pair_entries.groupBy("subtrie", "pair").applyInArrow(
                _make_trie_join("slice", max_distance), _EDGE_SCHEMA
            )
        )
    return edges


def _explode_slice_pairs(
    entries: DataFrame, max_distance: int, task_codes: int
) -> DataFrame:
    """Replicate each entry of a large subtrie for every candidate slice ``pair`` that includes its slice."""
    sorted_entries = entries.repartitionByRange(
        "subtrie", "fingerprint"
    ).sortWithinPartitions("subtrie", "fingerprint")
    slice_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(task_codes)
    )
    sliced = write_scratch_table(
        sorted_entries.withColumn("slice", slice_id), "subtrie-slices"
    )
    set_in_all = F.bit_and("fingerprint")
    set_in_any = F.bit_or("fingerprint")
    slice_masks = sliced.groupBy("subtrie", "slice").agg(
        set_in_all.alias("ones"), F.bitwise_not(set_in_any).alias("zeros")
    )
    a, b = F.col("a"), F.col("b")
    sides = [
        slice_masks.select("subtrie", F.struct("slice", "ones", "zeros").alias(side))
        for side in "ab"
    ]
    min_distance = F.bit_count(
        a.ones.bitwiseAND(b.zeros).bitwiseOR(a.zeros.bitwiseAND(b.ones))
    )
    pairs = (
        sides[0]
        .join(sides[1], "subtrie")
        .filter((a["slice"] <= b["slice"]) & (min_distance <= max_distance))
    )
    pairs = pairs.select(
        "subtrie", F.array_distinct(F.array(a["slice"], b["slice"])).alias("pair")
    )
    return sliced.join(
        pairs.withColumn("slice", F.explode("pair")), ["subtrie", "slice"]
    )


def _make_trie_join(root_column: str, max_distance: int) -> Callable:
    """Build a grouped-map function that self-joins each subtrie, or joins the group's first slice with its last."""

    def join_tries(entries: pa.Table) -> pa.Table:
        root_keys = entries[root_column].to_numpy()
        codes = entries["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((codes, root_keys))
        root_starts = np.unique(root_keys[order], return_index=True)[1]
        roots = np.arange(len(root_starts))
        root_pairs = (
            (roots, roots) if root_column == "subtrie" else (roots[:1], roots[-1:])
        )
        pairs = BinaryTrie(codes[order], root_starts).close_pairs(
            *root_pairs, max_distance
        )
        nodes = entries["node"].to_numpy()[order]
        component_roots = nodes[find_component_roots(len(nodes), pairs)]
        return pa.table(
            {
                "one": nodes[nodes != component_roots],
                "other": component_roots[nodes != component_roots],
            }
        )

    return join_tries


def _compute_fingerprints(words: WordSequences, shingle_words: int) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_idx, offset = expand_runs(shingle_counts)
    all_words = list_array(words.values(), words.bounds[[0, -1]])
    joined_text = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
        0
    ].as_py()
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    first_word = words.bounds[text_idx] + offset
    starts = byte_offsets[first_word]
    ends = (
        byte_offsets[first_word + np.minimum(word_counts[text_idx], shingle_words)] - 1
    )
    bit_counts = np.zeros((len(word_counts), 64), np.int64)
    for batch_start in range(0, len(text_idx), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            joined_text[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        text_starts = np.flatnonzero(np.diff(text_idx[batch_slice], prepend=-1))
        # Pack four 16-bit counters into each 64-bit lane. A batch has too few shingles to overflow them.
        bit_counts[text_idx[batch_slice][text_starts]] += np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), text_starts
        ).view(np.uint16)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
