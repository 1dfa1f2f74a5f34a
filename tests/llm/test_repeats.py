"""Test byte-level and word-level exact substring deduplication against brute force."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rekindle.llm import jobs
from rekindle.llm.repeats import PassageBlock, WindowDeduplicator
from rekindle.llm.substring_dedup import factorize_passages, remove_repeated_substrings
from rekindle.llm.suffix_dedup import longest_previous_factors, remove_later_copies
from rekindle.llm.suffixes import sort_suffixes
from rekindle.llm.units import ByteSequences, WordSequences
from tests.llm.support import (
    make_dirty_documents,
    collect_by_id,
    documents,
    generate_text,
    read_texts,
    flags_to_spans,
    generate_overlapping_texts,
    split_words,
)
from tests.support import get_sample_dir


def without_later_copies(texts: dict, window: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        removed = [False] * len(content)
        for i in range(len(content) - window + 1):
            if content[i : i + window] in seen:
                removed[i : i + window] = [True] * window
            seen.add(content[i : i + window])
        results[doc_id] = (
            len(content),
            flags_to_spans(removed),
            bytes(b for b, is_removed in zip(content, removed) if not is_removed),
        )
    return results


def without_any_copies(texts: dict, window: int) -> dict:
    words_by_doc = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    counts = Counter(
        words[i : i + window]
        for words in words_by_doc.values()
        for i in range(len(words) - window + 1)
    )
    results = {}
    for doc_id, words in words_by_doc.items():
        removed = [False] * len(words)
        for i in range(len(words) - window + 1):
            if counts[words[i : i + window]] > 1:
                removed[i : i + window] = [True] * window
        results[doc_id] = (
            len(words),
            flags_to_spans(removed),
            " ".join(w for w, is_removed in zip(words, removed) if not is_removed),
        )
    return results


BYTE_LEVEL_CASE = remove_later_copies, without_later_copies, "n_bytes"
WORD_LEVEL_CASE = remove_repeated_substrings, without_any_copies, "n_words"


@pytest.mark.parametrize(
    "method, window, block_passages",
    [
        (BYTE_LEVEL_CASE, 100, 2000),
        (BYTE_LEVEL_CASE, 100, 3),
        (BYTE_LEVEL_CASE, 9, 40),
        (WORD_LEVEL_CASE, 35, 3),
        (WORD_LEVEL_CASE, 2, 200),
    ],
)
def test_dedup_matches_brute_force_across_block_sizes(method, window, block_passages):
    deduplicate, brute_force, size_col = method
    texts = generate_overlapping_texts(seed=window + block_passages)
    assert collect_by_id(
        deduplicate(documents(texts), window, block_passages), size_col, "spans", "kept"
    ) == brute_force(texts, window)


@pytest.mark.parametrize(
    "method, window", [(BYTE_LEVEL_CASE, 100), (WORD_LEVEL_CASE, 35)]
)
def test_dedup_handles_long_texts_duplicate_rows_and_extra_columns(method, window):
    deduplicate, brute_force, size_col = method
    long_text = generate_text(random.Random(1), 80_000)
    texts = {
        1: long_text,
        2: long_text[:700] + long_text[-40_000:],
        3: "z" * 70_000,
        4: None,
        5: "",
    }
    assert collect_by_id(
        deduplicate(make_dirty_documents(texts)), size_col, "spans", "kept"
    ) == brute_force(texts, window)


def test_ignores_matches_shorter_than_window_or_crossing_document_boundaries():
    shared = [f"w{i}" for i in range(35)]
    texts = {
        1: shared,
        2: shared[:34],
        3: [shared[34], "end"],
        4: ["start", *shared[1:]],
    }
    deduped_df = remove_repeated_substrings(
        documents({key: " ".join(words) for key, words in texts.items()}).coalesce(1)
    )
    assert not any(collect_by_id(deduped_df, "spans").values())


def test_line_shared_by_all_documents_does_not_skew_blocks():
    rng = random.Random(2)
    line = generate_text(rng, 14)
    docs = documents(
        {
            doc_id: f"{generate_text(rng, 20)} {line} {generate_text(rng, 20)}"
            for doc_id in range(400)
        }
    )

    def check_block_size(block: PassageBlock) -> np.ndarray:
        assert len(block.windows) < 200
        return np.zeros(block.windows.sum(), bool)

    assert (
        WindowDeduplicator(ByteSequences, 100, check_block_size, block_passages=50)
        .remove(docs)
        .toArrow()
        .num_rows
        == 400
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=5))
def test_longest_previous_factors_match_brute_force(passages):
    suffixes = [text[i:] for text in passages for i in range(len(text))]
    block = PassageBlock(
        ByteSequences(pa.array(passages)),
        1,
        np.array([len(text) for text in passages]),
        np.ones(len(passages)),
    )
    expected = [
        max(
            size
            for size in range(len(suffix) + 1)
            if any(prev.startswith(suffix[:size]) for prev in ["", *suffixes[:i]])
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert longest_previous_factors(sort_suffixes(block)).tolist() == expected


def test_factorization_finds_repeat_crossing_factor_boundary():
    block = PassageBlock(
        WordSequences(pa.array(["a b c d e", "a b c d", "c d e"])),
        3,
        np.array([3, 2, 1]),
        np.ones(3),
    )
    assert sorted(zip(*factorize_passages(block))) == [(0, 4), (2, 3), (3, 4), (5, 3)]


def test_suffix_array_job_reports_counts_and_digests(spark):
    data_dir = get_sample_dir("sf0.001")
    expected = {
        doc_id: (
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (size, spans, deduped_bytes) in without_later_copies(
            read_texts(data_dir), 100
        ).items()
    }
    assert (
        collect_by_id(
            jobs.suffix_array_dedup(spark, data_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
