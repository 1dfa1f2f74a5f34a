"""Audits of the provider call log: batch outcomes, retries, circuit breakers and recipients to replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.delivery.settings import DEFAULT_BREAKER_FAILURES, RetryPolicy
from rekindle.functions.status import classify_status, is_accepted, is_rate_limited
from rekindle.functions.values import matching_labels, nan_as_null
from rekindle.monitoring.provider import deduplicate_calls
from rekindle.operators.audience import get_suppressed_renters
from rekindle.operators.joins import lookup_join, salted_lookup_join
from rekindle.operators.ordering import number_streaks
from rekindle.operators.reports import REPORT_KEY
from rekindle.operators.sent_log import SENT_LOG_KEY
from rekindle.sources.folders import materialize

_CALL_FIELDS = ("campaign_id", "run_date", "batch_size", "status_code")


def get_final_outcomes(attempts: DataFrame) -> DataFrame:
    """Return one row per batch with its last call's outcome, call count, first call time and total elapsed time."""
    elapsed = nan_as_null("elapsed_ms").alias("elapsed_ms")
    return (
        deduplicate_calls(
            attempts, "batch_id", "attempt", "attempted_at", elapsed, *_CALL_FIELDS
        )
        .groupBy("batch_id")
        .agg(
            _last_call(),
            F.count("*").alias("calls"),
            F.min("attempted_at").alias("first_call_at"),
            F.sum("elapsed_ms").alias("total_elapsed_ms"),
        )
        .select(
            "batch_id",
            "last.campaign_id",
            "last.run_date",
            "last.batch_size",
            F.col("last.status_code").alias("final_status"),
            classify_status("last.status_code").alias("outcome"),
            "calls",
            "first_call_at",
            "total_elapsed_ms",
        )
    )


def replay_list(
    attempts: DataFrame, sent_log: DataFrame, suppressions: DataFrame
) -> DataFrame:
    """Return recipients of failed batches who are neither in the sent log for that campaign nor suppressed."""
    failures = (
        attempts.filter(~is_accepted())
        .select(
            "campaign_id",
            F.explode("renter_ids").alias("renter_id"),
            "batch_id",
            "attempted_at",
        )
        .filter(F.col("renter_id").isNotNull())
        .groupBy(*SENT_LOG_KEY)
        .agg(
            F.count_distinct("batch_id").alias("failed_batches"),
            F.min("attempted_at").alias("first_failed_at"),
            F.max("attempted_at").alias("last_failed_at"),
        )
    )
    unsent = failures.join(sent_log, list(SENT_LOG_KEY), "left_anti")
    return lookup_join(
        unsent, get_suppressed_renters(suppressions), "renter_id", how="left_anti"
    ).select(failures.columns)


def find_circuit_breaker_streaks(
    attempts: DataFrame, failure_threshold: int = DEFAULT_BREAKER_FAILURES
) -> DataFrame:
    """Find failure streaks in each run that would trip a circuit breaker, and count the batches it would block."""
    batches = (
        attempts.groupBy("batch_id")
        .agg(_last_call())
        .select("batch_id", "last.*")
        .select(*REPORT_KEY, "batch_id", "batch_size", (~is_accepted()).alias("failed"))
    )
    candidate_runs = (
        batches.groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("run_batches"),
            F.count_if("failed").alias("run_failures"),
        )
        .filter(F.col("run_failures") >= failure_threshold)
    )
    numbered = number_streaks(
        lookup_join(batches, candidate_runs, *REPORT_KEY),
        REPORT_KEY,
        ["batch_id"],
        "failed",
    )
    failed_batches = materialize(numbered.filter("failed"))
    streaks = (
        failed_batches.groupBy(*REPORT_KEY, "stretch")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            (F.min("position") + (failure_threshold - 1)).alias("position"),
            F.count("*").alias("streak_batches"),
            F.sum("batch_size").alias("streak_recipients"),
        )
        .filter(F.col("streak_batches") >= failure_threshold)
    )
    return streaks.join(failed_batches, [*REPORT_KEY, "position"]).select(
        *REPORT_KEY,
        "first_batch_id",
        F.col("batch_id").alias("opening_batch_id"),
        "streak_batches",
        "streak_recipients",
        (F.col("run_batches") - F.col("position")).alias("later_batches"),
    )


def find_retry_violations(
    attempts: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row per logged call and retry policy violation."""
    attempt = F.col("attempt")
    previous_attempts = attempts.groupBy(
        "batch_id", F.try_add(attempt, F.lit(1)).alias("attempt")
    ).agg(F.bool_and(is_rate_limited()).alias("retry_was_due"))
    last_attempts = attempts.groupBy("batch_id").agg(
        F.max(attempt).alias("last_attempt")
    )
    violations = matching_labels(
        {
            "too_many_calls": attempt > policy.max_calls,
            "retried_non_429": ~F.col("retry_was_due"),
            "missing_call": (attempt > 1) & F.col("retry_was_due").isNull(),
            "gave_up_early": is_rate_limited()
            & (attempt < policy.max_calls)
            & (attempt == F.col("last_attempt")),
        }
    )
    calls = attempts.select(
        "request_id", "campaign_id", "batch_id", "attempt", "status_code"
    )
    calls_with_previous = salted_lookup_join(
        calls, previous_attempts, "batch_id", "attempt", how="left"
    )
    # Nearly all calls are first attempts that needed no retry; filter them out before the second join.
    candidates = calls_with_previous.filter(
        (attempt > 1) | is_rate_limited() | F.col("retry_was_due").isNotNull()
    )
    return lookup_join(candidates.distinct(), last_attempts, "batch_id").select(
        "request_id",
        F.explode(violations).alias("violation"),
        "campaign_id",
        "batch_id",
        "attempt",
    )


def _last_call() -> Column:
    return F.max(F.struct("attempt", "request_id", *_CALL_FIELDS)).alias("last")
