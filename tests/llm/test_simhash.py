"""Test SimHash components against a pure Python all-pairs fingerprint comparison."""

import random
import string

import numpy as np
import pytest
import xxhash

from rekindle.llm import jobs
from rekindle.llm.hamming_trie import BinaryTrie
from rekindle.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_components,
)
from tests.llm.support import (
    make_dirty_documents,
    collect_by_id,
    documents,
    generate_text,
    read_texts,
    generate_overlapping_texts,
    split_words,
)
from tests.support import rows, get_sample_dir


def simhash(text: str | None) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(codes: dict, max_distance: int) -> set[tuple]:
    return {
        (a, b)
        for a in codes
        for b in codes
        if a < b and (codes[a] ^ codes[b]).bit_count() <= max_distance
    }


def compute_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def generate_clustered_codes(seed: int, count: int) -> list[int]:
    """Generate distinct 64-bit codes by flipping a few bits of previously generated codes."""
    rng = random.Random(seed)
    codes = [0, (1 << 64) - 1, rng.getrandbits(64)]
    while len(codes) < count:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(codes))


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_returns_each_pair_within_hamming_distance_once(budget):
    codes = generate_clustered_codes(budget, 500)
    root = np.array([0])
    batches = BinaryTrie(np.array(codes, np.uint64), root).close_pairs(
        root, root, budget
    )
    actual = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    assert sorted(actual) == sorted(close_pairs(dict(enumerate(codes)), budget))


@pytest.mark.parametrize("task_codes", [20_000, 25])
def test_components_match_brute_force_even_when_subtries_are_split(spark, task_codes):
    codes = dict(enumerate(generate_clustered_codes(7, 400)))
    signed = np.array(list(codes.values()), np.uint64).view(np.int64).tolist()
    edges = build_fingerprint_edges(
        spark.createDataFrame(enumerate(signed), "node long, fingerprint long"),
        4,
        task_codes,
    )
    assert compute_connected_components(
        codes, rows(edges)
    ) == compute_connected_components(codes, close_pairs(codes, 4))


def test_components_match_brute_force_for_edge_case_and_long_texts():
    long_text = generate_text(random.Random(5), 40_000)
    texts = generate_overlapping_texts(seed=4) | {
        1: long_text,
        2: long_text.upper().replace("Ü", "ü").replace("É", "é") + " more",
    }
    codes = {doc_id: simhash(text) for doc_id, text in texts.items()}
    actual = collect_by_id(
        simhash_components(documents(texts)), "fingerprint", "component_id"
    )
    assert {doc_id: code % (1 << 64) for doc_id, (code, _) in actual.items()} == codes
    assert {
        doc_id: component_id for doc_id, (_, component_id) in actual.items()
    } == compute_connected_components(codes, close_pairs(codes, 4))
    assert actual[2][1] == 1


def test_dedup_keeps_one_row_per_component_and_preserves_columns():
    docs = make_dirty_documents(
        {1: "a b c d e", 2: "A b  c d\ne", 3: "other words", 4: None, 5: " "}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_id(deduped_df, "text") == {
        1: "a b c d e",
        3: "other words",
        4: None,
    }
    assert set(collect_by_id(deduped_df, "node").values()) == {"theirs"}


def test_job_matches_brute_force_on_sample_documents(spark):
    data_dir = get_sample_dir("sf0.001")
    codes = {doc_id: simhash(text) for doc_id, text in read_texts(data_dir).items()}
    components = compute_connected_components(codes, close_pairs(codes, 4))
    expected = {
        doc_id: (f"{code:016x}", components[doc_id]) for doc_id, code in codes.items()
    }
    assert (
        collect_by_id(
            jobs.simhash_near_dedup(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )
