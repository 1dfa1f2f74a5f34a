"""Pack document pieces into as few fixed-length training sequences as possible, without splitting any piece."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rekindle.llm.corpus import add_group_row_number, get_unused_column_name
from rekindle.llm.packing_plan import PackingPattern, plan_sequences
from rekindle.sources.folders import write_scratch_table
from rekindle.sources.inputs import create_local_dataframe

_PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row of ``tokenize_into_pieces`` a zero-based ``sequence_id`` and ``offset``, leaving no gaps.

    A single plan for the whole corpus is built from its length histogram, which has at most ``capacity`` rows. Pieces
    of equal length are interchangeable, so the n-th one is assigned to the plan's n-th slot for that length.

    Requires ``doc_id``, ``piece`` and ``length``, and rejects lengths outside 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through. Duplicate rows each get their
    own slot, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = write_scratch_table(pieces.drop("sequence_id", "offset"), "pieces")
    patterns = plan_sequences(
        dict(pieces.groupBy("length").count().collect()), capacity
    )
    placements_df = create_local_dataframe(
        spark,
        list(_iter_placements(patterns)),
        StructType([StructField(n, LongType()) for n in _PLACEMENT_FIELDS]),
    )
    rank_name = get_unused_column_name(pieces, "rank")
    placement_name = get_unused_column_name(pieces, "seat")
    rank = F.col(rank_name)
    placement = F.col(placement_name)
    ranked_df = add_group_row_number(pieces, "length", ["doc_id", "piece"], rank_name)
    joined_df = ranked_df.join(
        F.broadcast(
            placements_df.select("length", F.struct("*").alias(placement_name))
        ),
        "length",
    )
    relative_rank = rank - placement.first_rank
    return joined_df.filter(
        (rank >= placement.first_rank) & (rank < placement.end_rank)
    ).select(
        *(f"`{name}`" for name in pieces.columns),
        (
            placement.first_sequence
            + F.call_function("div", relative_rank, placement.per_sequence)
        ).alias("sequence_id"),
        (
            placement.first_offset
            + relative_rank % placement.per_sequence * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ordered ``ids`` and the ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _iter_placements(patterns: Sequence[PackingPattern]) -> Iterator[dict]:
    """Yield the range of piece ranks and their target position for each pattern and piece length."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * pattern.repeats
            yield dict(
                zip(
                    _PLACEMENT_FIELDS,
                    (
                        length,
                        first_rank,
                        assigned_counts[length],
                        per_sequence,
                        sequence_id,
                        offset,
                    ),
                )
            )
            offset += per_sequence * length
        sequence_id += pattern.repeats
