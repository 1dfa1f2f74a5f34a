"""Identify pending recipients and split them into ordered, fixed-size batches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.delivery.settings import DEFAULT_BATCH_SIZE, require_positive
from rekindle.functions.time import integer_divide
from rekindle.operators.ordering import (
    PARTITION_ID,
    global_row_index,
    sort_into_partitions,
)
from rekindle.operators.scores import PROBABILITY

MISSING_ID = "missing_renter_id"
ALREADY_SENT = "already_sent"
DUPLICATE = "duplicate"

_DUPLICATES_PER_RUN = 10_000


def is_pending() -> Column:
    """Return a predicate matching classified renters with no ``skip_reason``."""
    return F.col("skip_reason").isNull()


def classify_recipients(
    recipients: DataFrame, already_sent: DataFrame, priority: str | None = None
) -> DataFrame:
    """Deduplicate by renter id, returning a ``copies`` count, ``skip_reason`` and ``recipient`` struct for each.

    Pending renters have a null ``skip_reason`` and keep the row with the highest ``priority``. Partial
    aggregation before the shuffle prevents skew from heavily duplicated or null ids.
    """
    ranked = F.struct(
        *([priority] if priority else []), F.struct("*").alias("recipient")
    )
    sent_ids = (
        already_sent.select("renter_id").distinct().withColumn("logged", F.lit(True))
    )
    skip_reason = F.when(F.col("renter_id").isNull(), MISSING_ID).when(
        F.col("logged"), ALREADY_SENT
    )
    return (
        recipients.select("renter_id", ranked.alias("ranked"))
        .groupBy("renter_id")
        .agg(F.count("*").alias("copies"), F.max("ranked").alias("best"))
        .join(sent_ids, "renter_id", "left")
        .withColumn("skip_reason", skip_reason)
        .select(
            "renter_id",
            "copies",
            "skip_reason",
            F.when(is_pending(), F.col("best.recipient")).alias("recipient"),
        )
    )


@dataclass(frozen=True)
class SendPlan:
    """A classified recipient list, materialized so that batches are stable across task retries.

    Attributes:
        renters: The output of ``classify_recipients``, with a consecutive zero-based ``position`` for pending renters.
        listed: The number of rows in the recipient list.
        pending: The number of renters to send to.
    """

    renters: DataFrame
    listed: int
    pending: int

    @classmethod
    def of(
        cls, recipients: DataFrame, already_sent: DataFrame, priority: str | None = None
    ) -> "SendPlan":
        """Build a plan that orders renters not in ``already_sent`` by descending ``priority``, then by id."""
        priority_order = [F.col("recipient")[priority].desc()] if priority else []
        sorted_renters = sort_into_partitions(
            classify_recipients(recipients, already_sent, priority),
            ["skip_reason", *priority_order, "renter_id"],
        )
        # Collects only one row per shuffle partition.
        partition_counts = (
            sorted_renters.groupBy(PARTITION_ID)
            .agg(F.sum("copies"), F.count_if(is_pending()))
            .collect()
        )
        pending_counts = {
            partition_id: pending_count
            for partition_id, _, pending_count in partition_counts
        }
        total_rows = sum(row_count for _, row_count, _ in partition_counts)
        return cls(
            sorted_renters.withColumn("position", global_row_index(pending_counts)),
            total_rows,
            sum(pending_counts.values()),
        )

    def batched(self, batch_size: int, canary: bool = False) -> DataFrame:
        """Assign each pending ``recipient`` a ``batch_index``. With ``canary``, batch 0 holds a single recipient."""
        require_positive(batch_size=batch_size)
        batch_index = integer_divide(
            F.col("position") + (batch_size - 1 if canary else 0), batch_size
        )
        return self.renters.filter(is_pending()).select(
            batch_index.alias("batch_index"), "position", "recipient"
        )

    def skipped_rows(self) -> DataFrame:
        """Return ``renter_id`` and ``outcome`` for every skipped row of the recipient list."""
        skip_counts = self.renters.select(
            "renter_id",
            F.coalesce("skip_reason", F.lit(DUPLICATE)).alias("outcome"),
            (F.col("copies") - is_pending().cast("long")).alias("rows"),
        ).filter(F.col("rows") > 0)
        # One id may have many duplicates, so split them into bounded chunks and repartition before exploding.
        chunk_starts = F.sequence(
            F.lit(0).cast("long"), F.col("rows") - 1, F.lit(_DUPLICATES_PER_RUN)
        )
        chunk_size = F.least(
            F.col("rows") - F.col("start"), F.lit(_DUPLICATES_PER_RUN)
        ).cast("int")
        parallelism = self.renters.sparkSession.sparkContext.defaultParallelism
        return (
            skip_counts.withColumn("start", F.explode(chunk_starts))
            .repartition(
                min(
                    parallelism, 1 + (self.listed - self.pending) // _DUPLICATES_PER_RUN
                ),
                "renter_id",
                "start",
            )
            .select(
                "renter_id",
                "outcome",
                F.explode(F.sequence(F.lit(1), chunk_size)).alias("copy"),
            )
            .drop("copy")
        )


def plan_batches_by_score(
    audience: DataFrame, already_sent: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the planned batches for a scored audience, highest scores first, without sending anything."""
    require_positive(batch_size=batch_size)
    return (
        SendPlan.of(
            audience.select("renter_id", PROBABILITY),
            already_sent,
            priority=PROBABILITY,
        )
        .batched(batch_size)
        .select("batch_index", "position", "recipient.*")
        .groupBy("batch_index")
        .agg(
            F.count("*").cast("int").alias("batch_size"),
            F.sort_array(F.collect_list(F.struct("position", "renter_id")))[
                "renter_id"
            ].alias("renter_ids"),
            F.max(PROBABILITY).alias("highest_probability"),
            F.min(PROBABILITY).alias("lowest_probability"),
        )
    )
