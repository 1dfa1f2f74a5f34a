"""Send orchestration: plan the batches, dispatch them in parallel, and record deliveries in the sent log."""

import logging
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.delivery.batching import SendPlan
from rekindle.delivery.journal import SendJournal
from rekindle.delivery.lane import RECEIPT_SCHEMA, SENT, PartitionSender
from rekindle.delivery.provider import Provider
from rekindle.delivery.settings import DEFAULT_SETTINGS, RateLimit, SendSettings
from rekindle.functions.time import utc_now
from rekindle.operators.sent_log import SentLog
from rekindle.sources.task_files import TaskFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SendSummary:
    """Recipient row counts by outcome. Halted rows count as failed."""

    total_sent: int = 0
    total_failed: int = 0
    total_skipped: int = 0
    elapsed_seconds: float = 0.0

    @property
    def audience_size(self) -> int:
        return self.total_sent + self.total_failed + self.total_skipped


@dataclass(frozen=True)
class SendResult:
    """The result of a send. Its DataFrames read persisted rows, so evaluating them never calls the provider again."""

    campaign_id: str
    run_date: date
    started_at: datetime
    summary: SendSummary
    plan: SendPlan
    batches: DataFrame

    def batched_renters(self) -> DataFrame:
        """Return each pending renter with the ``outcome`` and ``batch_index`` of their batch."""
        return self.batches.select(
            F.explode("renter_ids").alias("renter_id"), "outcome", "batch_index"
        )

    def outcomes(self) -> DataFrame:
        """Return one outcome per input row. Skipped rows have the skip reason as outcome and a null batch index."""
        return self.batched_renters().unionByName(
            self.plan.skipped_rows(), allowMissingColumns=True
        )

    def calls(self) -> DataFrame:
        """Return one row per provider call, with its response and the backoff delay that followed."""
        calls_df = self.batches.select(
            "batch_index", F.size("renter_ids").alias("batch_size"), F.inline("calls")
        )
        return calls_df.withColumn(
            "attempted_at", F.col("attempted_at").cast("timestamp_ntz")
        )


class ProviderOutage(RuntimeError):
    """A circuit breaker opened or a canary failed. Deliveries so far are logged, so a retry is safe."""

    def __init__(self, result: SendResult) -> None:
        super().__init__(
            f"{result.campaign_id}: send halted with {result.summary.total_failed} undelivered"
        )
        self.result = result


def send_campaign(
    recipients_df: DataFrame,
    campaign_id: str,
    run_date: date,
    provider: Provider,
    sent_log: SentLog,
    settings: SendSettings = DEFAULT_SETTINGS,
    canary: bool = False,
    among: DataFrame | None = None,
    on_abort: Callable[[DataFrame], object] | None = None,
) -> SendResult:
    """Send one message to each renter in ``recipients_df`` who is not yet in the campaign's sent log.

    ``recipients_df`` must have a ``renter_id`` column; all its columns are passed to the provider. A batch that
    fails or raises does not stop the others, and is left out of the sent log so the next send retries it.
    With ``canary``, intended for retries after an outage, the first renter is sent as a separate batch and the
    rest follow only if it succeeds. For a small recipient list, pass a superset of its renters as ``among`` to
    filter the sent log during the scan and avoid shuffling all of it. If Spark aborts the job, ``on_abort``
    is called with the receipts of the batches attempted so far, and the error is then re-raised.

    Raises:
        ProviderOutage: A partition's circuit breaker opened, or the canary failed.
    """
    require_speculation_disabled(recipients_df.sparkSession)
    start_time = time.monotonic()
    started_at = utc_now()
    journal = SendJournal.start(sent_log, campaign_id, run_date)
    plan = SendPlan.of(
        recipients_df, sent_log.reached(campaign_id, among), settings.priority
    )
    logger.info(
        "%s: %d of %d recipients are to be sent", campaign_id, plan.pending, plan.listed
    )

    batched_df = plan.batched(settings.batch_size, canary)
    sent_count, halted = 0, False
    for batch_range in _iter_batch_ranges(plan.pending, settings, canary):
        wave_df = batched_df.filter(
            F.col("batch_index").between(batch_range[0], batch_range[-1])
        )
        lazy_receipts_df = dispatch_batches(
            wave_df, provider, journal, settings, len(batch_range), halted
        )
        try:
            receipts_df = journal.store_wave(batch_range.start, lazy_receipts_df)
        except Exception:
            if on_abort:
                _invoke_abort_callback(journal, on_abort)
            raise
        sent_count_expr = F.sum(
            F.when(F.col("outcome") == SENT, F.size("renter_ids")).otherwise(0)
        )
        wave_sent_count, breaker_open = receipts_df.agg(
            sent_count_expr, F.bool_or("breaker_open")
        ).first()
        sent_count += wave_sent_count
        halted = breaker_open or (canary and sent_count == 0)
    journal.finish(anything_sent=sent_count > 0)

    summary = SendSummary(
        sent_count,
        plan.pending - sent_count,
        plan.listed - plan.pending,
        round(time.monotonic() - start_time, 3),
    )
    logger.info("%s: %s", campaign_id, summary)
    result = SendResult(
        campaign_id, run_date, started_at, summary, plan, journal.batches()
    )
    if halted:
        raise ProviderOutage(result)
    return result


def send_until_done(
    recipients_df: DataFrame,
    campaign_id: str,
    run_date: date,
    provider: Provider,
    sent_log: SentLog,
    settings: SendSettings = DEFAULT_SETTINGS,
) -> list[SendResult]:
    """Send the campaign, then rebatch and retry failed renters until none remain. Return one result per pass.

    Each pass is committed to the sent log before the next begins, so a retry only sends the previous pass's failures.

    Raises:
        ProviderOutage: An entire pass delivered nothing, so an immediate retry would not help.
    """
    results = [
        send_campaign(
            recipients_df, campaign_id, run_date, provider, sent_log, settings
        )
    ]
    while (last_result := results[-1]).summary.total_failed:
        if not last_result.summary.total_sent:
            raise ProviderOutage(last_result)
        attempted_df = last_result.plan.batched(settings.batch_size).select(
            "recipient.*"
        )
        results.append(
            send_campaign(
                attempted_df, campaign_id, run_date, provider, sent_log, settings
            )
        )
    return results


def require_speculation_disabled(spark: SparkSession) -> None:
    """Raise ``RuntimeError`` if speculative execution is enabled."""
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError(
            "turn spark.speculation off: a second copy of a task would message people twice"
        )


def dispatch_batches(
    batched_df: DataFrame,
    provider: Provider,
    journal: SendJournal,
    settings: SendSettings,
    max_batches: int = sys.maxsize,
    halted: bool = False,
) -> DataFrame:
    """Distribute batches across partitions and return their receipts. Evaluating the result calls the provider.

    ``max_batches`` is an upper bound on the number of input batches, used to cap the partition count.
    """
    rate_limit = settings.rate_limit
    num_partitions = min(
        settings.lanes or batched_df.sparkSession.sparkContext.defaultParallelism,
        max_batches,
    )
    if rate_limit:
        num_partitions = min(num_partitions, rate_limit.calls)
    partition_limit = rate_limit and RateLimit(
        rate_limit.calls // num_partitions, rate_limit.seconds
    )
    sender = PartitionSender(
        journal.campaign_id,
        provider,
        settings,
        TaskFolder(journal.folder.uri),
        partition_limit,
        halted,
    )
    partition_key = F.col("batch_index")
    sort_columns = ["position"]
    if journal.campaign_id is None:
        # Offset by a campaign hash to avoid skew: the many small campaigns would otherwise all land in partition 0.
        partition_key = partition_key + F.crc32("campaign_id")
        sort_columns = ["campaign_id", "position"]
    return (
        batched_df.repartitionById(
            num_partitions, F.pmod(partition_key, num_partitions).cast("int")
        )
        .sortWithinPartitions(*sort_columns)
        .drop("position")
        .mapInArrow(sender, RECEIPT_SCHEMA)
    )


def _invoke_abort_callback(
    journal: SendJournal, on_abort: Callable[[DataFrame], object]
) -> None:
    """Call ``on_abort`` with the receipts so far. Failures are only logged so they cannot mask the original error."""
    try:
        on_abort(journal.batches_so_far())
    except Exception:
        logger.exception(
            "%s: the receipts of the aborted send could not be handed over",
            journal.campaign_id,
        )


def _iter_batch_ranges(
    pending_count: int, settings: SendSettings, canary: bool
) -> Iterator[range]:
    """Yield the range of batch indexes for each wave. The canary batch gets its own wave."""
    canary_count = min(pending_count, 1) if canary else 0
    if canary_count:
        yield range(canary_count)
    batch_indexes = range(
        canary_count,
        canary_count + len(range(canary_count, pending_count, settings.batch_size)),
    )
    batches_per_wave = settings.wave_batches or max(len(batch_indexes), 1)
    for start in range(0, len(batch_indexes), batches_per_wave):
        yield batch_indexes[start : start + batches_per_wave]
