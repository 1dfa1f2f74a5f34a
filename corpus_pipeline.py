"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
preserve their input columns. See each stage's operator for how it handles null, empty and very long texts, duplicate
rows, empty tables and extra columns. From the second stage on, there is one row per non-null ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.llm import jobs
from rekindle.llm.corpus import read_corpus_table, get_unused_column_name
from rekindle.llm.decontamination import drop_contaminated
from rekindle.llm.packing import pack_pieces
from rekindle.llm.secret_scan import redact_secrets
from rekindle.llm.simhash import drop_near_duplicates
from rekindle.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from rekindle.llm.toxicity import drop_toxic
from rekindle.sources.folders import write_scratch_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The classifier is trained on the documents in ``sf_dir``, so ``docs`` needs no labels."""
    model = jobs.train_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"), sf_dir
    )
    return drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), jobs.BENCHMARK_WINDOW
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` if present. No documents are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_length_col = get_unused_column_name(docs, "length_before")
    redacted = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Return one row per piece with its token ``ids``, checksum and sequence position."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(jobs.TOKENIZER), jobs.SEQUENCE_TOKENS
    )
    packed = pack_pieces(pieces, jobs.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
