"""Join helpers that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH, _SALT = "_key_hash", "_salt"

# A key is hot at about 50,000 rows or more. Any key outside the top 100 has under 1% of the rows.
_SAMPLE_FRACTION = 0.001
_HOT_SAMPLE_ROWS = 50
_MAX_HOT_KEYS = 100
# Even a low-frequency key may be sampled this many times by chance.
_HOT_KEY_SAMPLE_THRESHOLD = 5


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to ``lookup_df``, which is aggregated by the join key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from a shuffle
    and no later step reuses the join's partitioning. An aggregated side is already partitioned by the
    key, so a plain join would skip its shuffle and leave the hot key in one task. Adding the key's hash
    to the join keys restores both conditions, at the cost of one extra shuffle of the aggregated side.
    """
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how
    )
    return joined.drop(_KEY_HASH)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` with salted hot keys, for a materialized ``df`` that may have many exact duplicates.

    AQE detects skew by compressed size, so it misses duplicates, which compress extremely well.
    Instead, hot keys are found by sampling. Their rows are salted round-robin with one salt per core,
    and only their lookup rows are replicated for each salt. Sampling affects performance, never the result.
    """
    hot_key_hashes = _find_hot_key_hashes(df, keys)
    if not hot_key_hashes:
        return lookup_join(df, lookup_df, *keys, how=how)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_salts = F.when(F.xxhash64(*keys).isin(hot_key_hashes), parallelism).otherwise(1)
    # Unlike a random salt, a materialized row's position in its partition is deterministic across task retries.
    salted = df.withColumn(
        _SALT,
        ((F.monotonically_increasing_id() + F.spark_partition_id()) % num_salts).cast(
            "int"
        ),
    )
    replicated = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted, replicated, *keys, _SALT, how=how).drop(_SALT)


def is_hot(df: DataFrame, *keys: str) -> Column:
    """Return a non-null flag for keys estimated by sampling to exceed a quarter of an average shuffle partition.

    There can be at most four such keys per shuffle partition, regardless of the row count.
    """
    max_hot_keys = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = df.sample(_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*keys).alias(_KEY_HASH)
    )
    top_counts = dict(
        sampled.rollup(_KEY_HASH)
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    sample_size = top_counts.pop(None, 0)
    threshold = max(sample_size / max_hot_keys, _HOT_KEY_SAMPLE_THRESHOLD)
    return F.xxhash64(*keys).isin(
        [key_hash for key_hash, count in top_counts.items() if count > threshold]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null.

    A union and group-by can replace a chain of full outer joins with one shuffle and map-side aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    sample_counts = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(*keys))
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= _HOT_SAMPLE_ROWS)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return [key_hash for key_hash, _ in hot_keys]
