"""Helpers for document tables, which have ``doc_id`` and ``text`` columns and may have others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MIN_SLICES, _ROWS_PER_SLICE = 256, 50_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest text is kept.
    The ids are checked for duplicates first, to avoid shuffling full rows when they are already unique.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return valid_docs
    return (
        valid_docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )


def get_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null text with an empty string, and apply ``deduplicate_documents``."""
    return deduplicate_documents(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_group_row_number(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add or replace ``output_col`` with consecutive zero-based row numbers within each non-null group.

    Each group is split into slices by a hash of ``order_cols``. Slices are numbered independently and offset by the
    sizes of preceding slices, so no task processes a whole group and the result does not depend on partitioning.
    """
    n_slices = max(_MIN_SLICES, df.count() // _ROWS_PER_SLICE)
    slice_col = get_unused_column_name(df, "part")
    offset_col = get_unused_column_name(df, "before")
    sliced = df.withColumn(slice_col, F.pmod(F.xxhash64(*order_cols), F.lit(n_slices)))
    window = Window.partitionBy(group_col).orderBy(slice_col)
    offsets = sliced.groupBy(group_col, slice_col).count()
    offsets = offsets.select(
        group_col,
        slice_col,
        (F.sum("count").over(window) - F.col("count")).alias(offset_col),
    )
    row_idx = (
        F.row_number().over(
            Window.partitionBy(group_col, slice_col).orderBy(*order_cols)
        )
        - 1
    )
    return (
        sliced.join(offsets, [group_col, slice_col])
        .withColumn(output_col, F.col(offset_col) + row_idx)
        .drop(slice_col, offset_col)
    )
