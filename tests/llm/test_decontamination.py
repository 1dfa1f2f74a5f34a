"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from rekindle.llm import decontamination
from rekindle.llm.decontamination import (
    WindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_overlap,
)
from rekindle.llm.units import WordSequences
from tests.llm.support import (
    make_dirty_documents,
    collect_by_id,
    documents,
    generate_text,
    flags_to_spans,
    generate_overlapping_texts,
)
from tests.support import rows

QUESTION = "Which of these ten made-up words comes last in line?"


def normalise_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def overlap(text: str | None, items: list[tuple]) -> dict:
    words = normalise_words(text)
    match_mask = [False] * len(words)
    matched_ids = set()
    for item_id, item in ((item_id, normalise_words(item)) for item_id, item in items):
        size = min(len(item), 10)
        windows = {item[i : i + size] for i in range(len(item) - size + 1)} - {()}
        for i in (i for i in range(len(words)) if words[i : i + size] in windows):
            match_mask[i : i + size] = [True] * size
            matched_ids.add(item_id)
    return dict(
        n_words=len(words),
        spans=flags_to_spans(match_mask),
        item_ids=sorted(map(str, matched_ids - {None})),
    )


@pytest.fixture
def questions(spark):
    return spark.createDataFrame([(1, QUESTION)], "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1500])
def test_overlap_matches_brute_force_in_single_or_multiple_passes(
    spark, broadcast_bytes
):
    rng = random.Random(0)
    texts = generate_overlapping_texts(seed=6) | {
        1: f"{generate_text(rng, 30_000)} {QUESTION}"
    }
    excerpts = [
        normalise_words(text)[3:] for text in rng.choices(list(texts.values()), k=40)
    ]
    items = [
        (i % 35, ", ".join(words[: rng.randint(2, 25)]).title())
        for i, words in enumerate(excerpts)
    ]
    items += [
        (100, None),
        (101, "?!"),
        (None, "ONE"),
        (9, QUESTION),
        (9, QUESTION),
        (10, QUESTION),
        (11, "日本語 x y"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    actual = collect_by_id(
        find_overlap(documents(texts), benchmark, broadcast_bytes=broadcast_bytes),
        "overlap",
    )
    assert actual == {doc_id: overlap(text, items) for doc_id, text in texts.items()}
    assert {"10", "9"} <= set(actual[1]["item_ids"])


def test_frequent_window_on_both_sides_avoids_join_explosion(spark):
    benchmark = spark.range(2000).selectExpr(
        "id AS item_id", "repeat('la ', 100) AS text"
    )
    (actual,) = collect_by_id(
        find_overlap(documents({1: "la " * 300_000}), benchmark), "overlap"
    ).values()
    assert (
        actual["spans"] == [dict(start=0, end=300_000)]
        and len(actual["item_ids"]) == 2000
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        WordSequences, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = WindowIndex(
        **decontamination._build_benchmark_index(
            pa.table({"item_id": ["1"], "text": ["red fox"]}), 10
        )
    )
    previous_overlap = pa.nulls(2, pa.struct({"spans": pa.list_(pa.int64())}))
    actual = index.overlap(pa.array(["a red hen", "a red fox"]), previous_overlap)
    assert actual.field("item_ids").to_pylist() == [[], ["1"]]


def test_drop_contaminated_preserves_clean_rows(questions):
    docs = make_dirty_documents(
        {1: QUESTION.upper(), 2: QUESTION.replace("words", "things"), 3: None, 4: ""}
    )
    clean_df = drop_contaminated(docs, questions)
    assert clean_df.columns == docs.columns
    assert rows(clean_df) == [row for row in rows(docs) if row[1] != QUESTION.upper()]
    assert rows(drop_contaminated(docs, questions.limit(0))) == rows(docs)


def test_span_removal_preserves_surrounding_text(questions):
    docs = documents(
        {1: f"Über:\n{QUESTION} Not  {QUESTION}", 2: "Clean, text.", 3: None, 4: ""}
    )
    clean_df = remove_contaminated_spans(docs, questions)
    assert collect_by_id(clean_df, "text") == {
        1: "Über:\n? Not  ?",
        2: "Clean, text.",
        3: None,
        4: "",
    }
