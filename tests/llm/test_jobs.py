"""Test corpus jobs for output schema, empty input handling and parity with reference SQL where available."""

import duckdb
import pytest

from rekindle.llm import jobs, jobs_sql
from tests.llm.support import (
    SCHEMAS,
    generate_overlapping_texts,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, get_sample_dir

PREDICTIONS_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    jobs.best_fit_packing: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    jobs.quality_scores: PREDICTIONS_SCHEMA,
    jobs.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    jobs.secret_scan: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    jobs.shard_assignment: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    jobs.toxicity_scores: PREDICTIONS_SCHEMA,
    jobs.suffix_array_dedup: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    jobs.simhash_near_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.benchmark_decontamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert result.collect() == []


@pytest.mark.parametrize("job", [jobs.substring_dedup, jobs.benchmark_decontamination])
@pytest.mark.parametrize("tangled", [False, True])
def test_job_matches_reference_sql(spark, tmp_path, job, tangled):
    texts = generate_overlapping_texts(seed=8)
    items = [
        dict(item_id=i, text=" ".join(split_words(text)[: i % 20]))
        for i, text in enumerate(texts.values())
    ]
    data_dir = (
        write_corpus(tmp_path, texts, benchmark=items)
        if tangled
        else get_sample_dir("sf0.001")
    )
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(jobs_sql, job.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(job(spark, data_dir).toArrow(), expected)
