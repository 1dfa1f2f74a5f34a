"""Replay failed deliveries for all campaigns in a single job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.delivery.history import build_attempt_rows
from rekindle.delivery.journal import SendJournal
from rekindle.delivery.provider import Provider
from rekindle.delivery.sender import require_speculation_disabled, dispatch_batches
from rekindle.delivery.settings import DEFAULT_SETTINGS, SendSettings
from rekindle.functions.time import integer_divide
from rekindle.monitoring.batches import replay_list
from rekindle.operators.audience import CONTACT_COLUMNS, DEFAULT_RULES
from rekindle.operators.joins import lookup_join, union_by_name
from rekindle.operators.ordering import running_sum
from rekindle.operators.sent_log import SENT_LOG_KEY, SentLog
from rekindle.sources.tables import AppendTable

NOT_CONTACTABLE = "not_contactable"


def replay_failures(
    attempts_df: DataFrame,
    profiles_df: DataFrame,
    suppressions_df: DataFrame,
    run_date: date,
    provider: Provider,
    sent_log: SentLog,
    settings: SendSettings = DEFAULT_SETTINGS,
    attempts_table: AppendTable | None = None,
) -> DataFrame:
    """Resend to failed recipients who are neither already reached nor suppressed, and update the sent log.

    Recipients are batched per campaign in ID order. Consent may have changed since a batch failed, so only
    renters whose profile still allows SMS are sent to. Like any send, a replay supersedes incomplete sends,
    in this case across all campaigns. ``priority`` and ``wave_batches`` are ignored. If ``attempts_table``
    is given, the provider calls are appended to it as ``send_attempts`` rows.

    Returns ``campaign_id``, ``renter_id``, ``outcome`` and ``batch_index`` for the whole replay list.
    """
    require_speculation_disabled(attempts_df.sparkSession)
    journal = SendJournal.start(sent_log, None, run_date)
    candidates_df = replay_list(
        attempts_df, sent_log.table.read(), suppressions_df
    ).select(*SENT_LOG_KEY)
    checks = DEFAULT_RULES.profile_checks(run_date)
    eligible_df = profiles_df.filter(
        checks["has_phone"] & checks["sms_consent"] & checks["no_dnd"]
    )
    contacts_df = eligible_df.groupBy("renter_id").agg(
        F.max(F.struct(*CONTACT_COLUMNS)).alias("recipient")
    )
    is_contactable = F.col("recipient").isNotNull()
    enriched_df = lookup_join(candidates_df, contacts_df, "renter_id", how="left")
    numbered_df = running_sum(
        enriched_df,
        ["campaign_id"],
        ["renter_id"],
        is_contactable.cast("long"),
        "position",
    )
    batch_index = integer_divide(F.col("position") - 1, settings.batch_size).alias(
        "batch_index"
    )
    batched_df = numbered_df.filter(is_contactable).select(
        "campaign_id", batch_index, "position", "recipient"
    )
    receipts_df = journal.store_wave(
        0, dispatch_batches(batched_df, provider, journal, settings)
    )
    journal.finish(anything_sent=True)
    if attempts_table:
        attempts_table.append(
            build_attempt_rows(receipts_df, run_date, settings.retry), [run_date]
        )
    outcomes_df = receipts_df.select(
        "campaign_id",
        F.explode("renter_ids").alias("renter_id"),
        "outcome",
        "batch_index",
    )
    return union_by_name(
        [
            outcomes_df,
            numbered_df.filter(~is_contactable).select(
                *SENT_LOG_KEY, F.lit(NOT_CONTACTABLE).alias("outcome")
            ),
        ]
    )
