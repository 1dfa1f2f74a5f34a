"""Predefined corpus jobs. Each applies one operator, with production settings, to full tables in a directory.

When an operator's output is large, the job reports counts and digests instead, which is enough to audit a corpus or
compare two runs. Call the operator directly to get the texts, spans or token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.llm.corpus import read_corpus_table, text_or_empty
from rekindle.llm.decontamination import find_overlap
from rekindle.llm.neighbours import find_nearest_neighbours
from rekindle.llm.packing import pack_pieces
from rekindle.llm.quality import fit_quality_model
from rekindle.llm.samples import in_fold
from rekindle.llm.secret_scan import BASE_RULES, add_secrets_column
from rekindle.llm.sharding import assign_shards, shard_for_key, build_uniform_tree
from rekindle.llm.simhash import simhash_components
from rekindle.llm.substring_dedup import remove_repeated_substrings
from rekindle.llm.suffix_dedup import remove_later_copies
from rekindle.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from rekindle.llm.toxicity import ToxicityModel, fit_toxicity_model

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
BENCHMARK_WINDOW = 10

_ROW_OVERHEAD_BYTES = 16


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir),
        tokenizer_file or get_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _predict_holdout(docs, held_out, model.score(F.col("text")), threshold)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Find the nearest neighbours of embeddings whose id is divisible by ``query_stride``, scored by distance."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_stride == 0), k
    )
    return neighbours.withColumnRenamed("distance", "score")


def substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 35
) -> DataFrame:
    """Remove all copies of long repeated passages and report word counts and a digest of each remaining text."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), min_words
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, reporting counts and a digest for the three base rules and spans for all rules."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_secrets = F.filter("secrets", lambda secret: secret.rule < len(BASE_RULES))
    return add_secrets_column(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in BASE_RULES),
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot by id, and report the shard it would get if one more shard were added."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_for_key(F.col("doc_id"), build_uniform_tree(shards + 1)).alias(
        "grown_shard"
    )
    return assign_shards(doc_metadata, build_uniform_tree(shards)).select(
        *doc_metadata.columns, "shard", "slot", grown_shard
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Predict each document's probability of being toxic and flag whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    return _predict_holdout(
        docs,
        _toxicity_holdout(),
        train_toxicity_model(docs, data_dir).score(F.col("text")),
        threshold,
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a classifier on ``docs`` and the labels in ``data_dir``, holding out a quarter for evaluation."""
    return fit_toxicity_model(
        docs,
        _read_labels(docs.sparkSession, data_dir, "toxic").filter(~_toxicity_holdout()),
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Keep only the first copy of long repeated strings and report byte counts and a digest of each remaining text."""
    return remove_later_copies(_read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash_components(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match the benchmark, with a count and digest of the matching item ids."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return find_overlap(
        docs, read_corpus_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW
    ).select(
        "doc_id",
        "overlap.n_words",
        _total_span_length("overlap.spans").alias("n_hit"),
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _toxicity_holdout() -> Column:
    return in_fold(2, 4)


def _predict_holdout(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
