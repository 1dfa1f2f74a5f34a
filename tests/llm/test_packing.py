"""Test that packing preserves token IDs and uses a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rekindle.llm import jobs
from rekindle.llm.packing import assemble_sequences, pack_pieces
from rekindle.llm.packing_plan import plan_sequences
from rekindle.llm.tokens import CachingEncoder, tokenize_into_pieces, get_tokenizer_path
from tests.llm.support import (
    make_dirty_documents,
    generate_text,
    read_texts,
    generate_overlapping_texts,
)
from tests.support import collect_records, get_sample_dir

FRAGMENTS = [
    *" \n\t'.,-aZé9日😀\0\x1c\x85\xa0 　",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str = jobs.TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(Path(get_tokenizer_path(name)).read_text())


def encode_text(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(name, texts):
    batches = [texts, [""], texts[:1]]
    for batch, (ids, offsets) in zip(
        batches, encoder(name).encode(list(map(pa.array, batches))), strict=True
    ):
        expected = [
            tokenizer(name).encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for pattern in plan_sequences(counts, 60):
        assert (
            pattern.repeats > 0
            and pattern.gap >= 0
            and sum(pattern.pieces.elements()) + pattern.gap == 60
        )
        assigned_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert assigned_counts == counts


def test_exact_fit_uses_fewer_sequences_than_best_fit_alone():
    # Best fit would put 50 with 40, then 35 with 30 and 25, and open a third sequence for 20.
    patterns = plan_sequences({50: 1, 40: 1, 35: 1, 30: 1, 25: 1, 20: 1}, 100)
    assert [sorted(pattern.pieces.elements()) for pattern in patterns] == [
        [20, 30, 50],
        [25, 35, 40],
    ]


def test_packs_long_pieces_before_combining_short_pieces():
    patterns = plan_sequences({55: 2, 40: 2, 20: 1, 70: 1}, 100)
    assert sum(pattern.repeats for pattern in patterns) == 3


def test_exact_fit_respects_remaining_piece_counts():
    assert plan_sequences({40: 1, 30: 1, 25: 1, 21: 1, 14: 1}, 100)[0].pieces == {
        40: 1,
        25: 1,
        21: 1,
        14: 1,
    }


def test_documents_round_trip_through_packed_sequences():
    texts = generate_overlapping_texts(seed=3) | {
        1: generate_text(random.Random(0), 20_000),
        2: " a" * 63,
        3: " a" * 64,
        4: " a" * 127,
    }
    pieces = tokenize_into_pieces(
        make_dirty_documents(texts), get_tokenizer_path(jobs.TOKENIZER), capacity=64
    )
    packed_df = pack_pieces(
        pieces.withColumns(
            {name: F.lit("theirs") for name in ("rank", "seat", "offset")}
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_records(assemble_sequences(packed_df))
    }
    restored = defaultdict(list)
    for row in collect_records(packed_df.orderBy("doc_id", "piece")):
        assert row["start"] == len(restored[row["doc_id"]]) and (
            row["piece"] == 0 or row["length"] == 64
        )
        assert row["rank"] == row["seat"] == "theirs"
        restored[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ].tolist()
    assert restored == {doc_id: encode_text(text) for doc_id, text in texts.items()}
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 65L AS length"), 64)


def test_job_packing_is_near_optimal(spark):
    data_dir = get_sample_dir("sf0.01")
    token_ids = {
        doc_id: np.array(encode_text(text), "<u4")
        for doc_id, text in read_texts(data_dir).items()
    }
    sequence_lengths = Counter()
    for row in collect_records(
        jobs.best_fit_packing(spark, data_dir).orderBy("offset")
    ):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["doc_id"]][row["start"] :][: row["length"]]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        sequence_lengths.total() == sum(map(len, token_ids.values()))
        and max(sequence_lengths.values()) <= 2048
    )
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 2048 + 1
