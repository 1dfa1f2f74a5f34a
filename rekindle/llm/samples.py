"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.llm.corpus import text_or_empty, deduplicate_documents
from rekindle.sources.folders import write_scratch_table


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes of the unique ``key``, regardless of partitioning."""
    row_count = max(df.count(), 1)
    hash_bucket = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(row_count))
    # Pre-filter so that each task does not send its own top max_rows rows to the final sort.
    return (
        df.filter(hash_bucket < 2 * max_rows + 100)
        .orderBy(hash_bucket, key)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, num_folds: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct full texts, each with its ``label`` and a ``fold`` for cross-fitting.

    ``labels`` has ``doc_id`` and ``label`` columns; labels other than 0 or 1 are ignored. Texts are deduplicated and
    given their majority label (1 on a tie) to prevent leakage between folds. If several rows share an id, its label
    applies to the lexicographically greatest text, so the row limit still holds.
    """
    majority_label = F.round(F.avg("label")).cast("int").alias("label")
    doc_labels_df = (
        labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id").agg(majority_label)
    )
    sampled_labels_df = hash_sample(
        doc_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_rows,
    )
    sampled_labels_df = F.broadcast(
        write_scratch_table(sampled_labels_df, "labelled-ids")
    )
    labelled_df = deduplicate_documents(
        docs.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels_df, "doc_id"
        )
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(num_folds)).cast("int")
    return write_scratch_table(
        labelled_df.groupBy("text").agg(majority_label).withColumn("fold", fold),
        "labelled-sample",
    )
