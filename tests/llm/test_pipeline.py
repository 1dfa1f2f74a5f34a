"""Test the pipeline on sample documents and injected cases. The insults and credentials are synthetic."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rekindle.llm.jobs import TOKENIZER
from rekindle.llm.tokens import get_tokenizer_path
from rekindle.sources.folders import write_scratch_table
from tests.llm.support import (
    make_dirty_documents,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
    read_texts,
    write_corpus,
)
from tests.support import collect_records, get_sample_dir, values


def test_each_stage_handles_injected_case_and_preserves_clean_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    texts = read_texts(data_dir)
    clean_texts = {key: generate_text(random.Random(key), 200) for key in "abcd"}
    question = max((row["text"] for row in read_rows(data_dir, "benchmark")), key=len)
    injected_texts = {
        -1: clean_texts["a"].replace(" ", " you stupid idiot ", 3),
        -2: clean_texts["b"].replace(" ", "\n"),
        -3: f"{clean_texts['c']} {question}",
        -4: f"{clean_texts['d']} password=madeup123",
        -5: clean_texts["b"],
        -6: None,
    }
    docs = make_dirty_documents(texts | injected_texts)
    remaining_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_scratch_table(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        remaining_ids.append(
            set(
                values(
                    docs.filter("doc_id < 0 AND (text IS NOT NULL OR doc_id = -6)"),
                    "doc_id",
                )
            )
        )
    assert remaining_ids == [
        {-2, -3, -4, -5, -6},
        {-3, -4, -5, -6},
        {-4, -5, -6},
        {-4, -5, -6},
    ]
    final_texts = collect_by_id(docs, "text")
    assert final_texts[-4] == f"{clean_texts['d']} password=[REDACTED]" and len(
        final_texts
    ) > 0.65 * len(texts)

    token_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for piece in collect_records(
        corpus_pipeline.pack(spark, docs, data_dir).orderBy("piece")
    ):
        token_ids[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert {key: tokenizer.decode(ids[:-1]) for key, ids in token_ids.items()} == {
        k: t or "" for k, t in final_texts.items()
    }


def test_drops_toxic_documents_from_unlabelled_batch(spark):
    clean_text = generate_text(random.Random("a"), 200)
    batch = documents(
        {-1: clean_text.replace(" ", " you stupid idiot ", 3), -2: clean_text}
    )
    assert values(
        corpus_pipeline.filter_toxicity(spark, batch, get_sample_dir("sf0.01")),
        "doc_id",
    ) == [-2]


def test_redaction_updates_character_count(spark):
    docs = documents(
        {1: "token=madeup", 2: "twelve chars"}, n_chars=12, length_before="theirs"
    )
    redacted_df = corpus_pipeline.redact(spark, docs, "")
    assert collect_by_id(redacted_df, "n_chars", "length_before") == {
        1: (16, "theirs"),
        2: (12, "theirs"),
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
