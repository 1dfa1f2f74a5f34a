"""Send simulations that run the real sender on the full recipient list against a fake provider.

No messages are sent. Each simulation uses an isolated copy of the sent log, and its recipients are all
profiles with SMS consent.
"""

from dataclasses import asdict, dataclass, replace
from datetime import date
from math import ceil

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.delivery import stand_ins
from rekindle.delivery.batching import (
    SendPlan,
    plan_batches_by_score,
    is_pending,
    classify_recipients,
)
from rekindle.delivery.events import read_events, write_events
from rekindle.delivery.lane import SENT
from rekindle.delivery.provider import Provider
from rekindle.delivery.replay import replay_failures
from rekindle.delivery.sender import (
    ProviderOutage,
    SendResult,
    send_campaign,
    send_until_done,
)
from rekindle.delivery.settings import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_BREAKER_FAILURES,
    RateLimit,
    RetryPolicy,
)
from rekindle.delivery.stand_ins import ProviderCallLog
from rekindle.functions.status import is_accepted, is_rate_limited
from rekindle.operators.audience import CONTACT_COLUMNS, select_scored_renters
from rekindle.operators.joins import union_by_name
from rekindle.operators.scores import DEFAULT_THRESHOLD
from rekindle.operators.sent_log import SENT_LOG_KEY, SentLog, get_sent_renters
from rekindle.plans.defaults import CAMPAIGN_ID, RUN_DATE, SCORE_TABLE
from rekindle.sources.folders import Folder, create_workspace
from rekindle.sources.inputs import (
    create_local_dataframe,
    read_renter_data,
    read_scores,
    read_table,
    read_tables,
)
from rekindle.sources.schemas import RUN_REPORTS_SCHEMA


@dataclass(frozen=True)
class _Rehearsal:
    folder: Folder
    campaign_id: str
    recipients: DataFrame
    log: SentLog

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, campaign_id: str) -> "_Rehearsal":
        folder = create_workspace(spark, "rehearsal")
        opted_in_df = read_table(spark, data_dir, "renter_profiles").filter(
            "sms_consent"
        )
        sent_log = SentLog(
            folder / "sent_log", base=read_table(spark, data_dir, "sent_log")
        )
        return cls(folder, campaign_id, opted_in_df.select(*CONTACT_COLUMNS), sent_log)

    @property
    def record(self) -> ProviderCallLog:
        return ProviderCallLog(self.folder / "provider")

    def send(self, provider: Provider, canary: bool = False, **overrides) -> SendResult:
        settings = replace(stand_ins.SIMULATION_SETTINGS, **overrides)
        return send_campaign(
            self.recipients,
            self.campaign_id,
            RUN_DATE,
            provider,
            self.log,
            settings,
            canary,
        )


def campaign_send(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Return the outcome of each recipient row when the provider intermittently rate-limits, fails and raises."""
    return (
        _Rehearsal.of(spark, data_dir, campaign_id)
        .send(stand_ins.flaky, batch_size=batch_size)
        .outcomes()
    )


def send_summary(
    spark: SparkSession, data_dir: str, *, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Return the run report of a flaky-provider send: audience size, sent/failed/skipped totals and elapsed time."""
    summary = _Rehearsal.of(spark, data_dir, campaign_id).send(stand_ins.flaky).summary
    report = dict(
        asdict(summary),
        campaign_id=campaign_id,
        run_date=RUN_DATE,
        audience_size=summary.audience_size,
    )
    return create_local_dataframe(spark, [report], RUN_REPORTS_SCHEMA)


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Return the exact rows a send would submit, with their batch and position, without calling the provider."""
    simulation = _Rehearsal.of(spark, data_dir, campaign_id)
    plan = SendPlan.of(simulation.recipients, simulation.log.reached(campaign_id))
    return plan.batched(batch_size).select("batch_index", "position", "recipient.*")


def delivery_retry_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    max_retries: int = RetryPolicy.max_retries,
    base_seconds: float = RetryPolicy.base_seconds,
    max_seconds: float = RetryPolicy.max_seconds,
) -> DataFrame:
    """Return every call a send makes to the flaky provider, with its response status and retry backoff."""
    retry = RetryPolicy(
        max_retries,
        base_seconds,
        max_seconds,
        sleep=stand_ins.SIMULATION_SETTINGS.retry.sleep,
    )
    calls_df = (
        _Rehearsal.of(spark, data_dir, campaign_id)
        .send(stand_ins.flaky, retry=retry)
        .calls()
    )
    verdict = (
        F.when(is_accepted(), "delivered")
        .when(F.col("wait_seconds").isNotNull(), "retry")
        .otherwise("failed")
    )
    return calls_df.withColumn("verdict", verdict).select(
        "batch_index",
        "attempt",
        "batch_size",
        "status_code",
        "verdict",
        "max_wait_seconds",
        "wait_seconds",
    )


def send_event_log(
    spark: SparkSession, data_dir: str, *, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Write the JSON event log of a flaky-provider send, and read it back without timing and free-text columns."""
    simulation = _Rehearsal.of(spark, data_dir, campaign_id)
    write_events(simulation.send(stand_ins.flaky), simulation.folder / "events")
    return read_events(simulation.folder / "events").drop(
        "timestamp",
        "elapsed_ms",
        "elapsed_seconds",
        "reason",
        "response_body",
        "error_type",
        "error",
    )


def campaign_send_resume(
    spark: SparkSession, data_dir: str, *, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Crash a send halfway, resume it, and count how often each renter was accepted and logged.

    The first run's worker processes exit at the start of its second wave, which fails the Spark job before
    the sent log is updated. The second run must recover from the stored receipts alone.
    """
    simulation = _Rehearsal.of(spark, data_dir, campaign_id)
    pending_df = (
        classify_recipients(simulation.recipients, simulation.log.reached(campaign_id))
        .filter(is_pending())
        .select("renter_id")
    )
    midpoint = max(1, ceil(pending_df.count() / DEFAULT_BATCH_SIZE) // 2)
    crash_markers = simulation.folder / "crash"
    try:
        simulation.send(
            simulation.record.watching(
                stand_ins.make_crashing_provider(midpoint, crash_markers), run=1
            ),
            wave_batches=midpoint,
        )
    except (PySparkException, Py4JJavaError):
        if not crash_markers.exists():
            raise
    simulation.send(simulation.record.watching(stand_ins.accepting, run=2))
    return simulation.record.audit(pending_df, simulation.log.reached(campaign_id))


def circuit_breaker_send(
    spark: SparkSession, data_dir: str, *, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Simulate an outage: four lanes trip the circuit breaker, one canary fails, and the next resumes the send."""
    simulation = _Rehearsal.of(spark, data_dir, campaign_id)
    num_lanes = 4
    results = []
    for attempt, provider in enumerate(
        [
            stand_ins.make_unavailable_provider(num_lanes),
            stand_ins.make_unavailable_provider(0),
            stand_ins.accepting,
        ],
        1,
    ):
        logging_provider = simulation.record.watching(provider, run=attempt)
        try:
            results.append(
                simulation.send(
                    logging_provider,
                    attempt > 1,
                    lanes=num_lanes,
                    breaker_failures=DEFAULT_BREAKER_FAILURES,
                )
            )
        except ProviderOutage as outage:
            results.append(outage.result)
        if not results[-1].summary.total_failed:
            break
    canary_df = (
        results[-1]
        .batched_renters()
        .filter((F.col("batch_index") == 0) & F.lit(len(results) > 1))
    )
    return (
        results[0]
        .batched_renters()
        .join(simulation.record.per_renter(), "renter_id", "left")
        .join(
            canary_df.select("renter_id", F.lit(True).alias("probed")),
            "renter_id",
            "left",
        )
        .select(
            "renter_id",
            "batch_index",
            F.col("outcome").alias("first_outcome"),
            F.col("probed").isNotNull().alias("is_canary"),
            F.col("accepted_in_run").alias("delivered_in_try"),
            "times_offered",
        )
    )


def send_until_drained(
    spark: SparkSession, data_dir: str, *, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Repeat a flaky-provider send until no recipients are pending, and return each renter's delivery round."""
    simulation = _Rehearsal.of(spark, data_dir, campaign_id)
    results = send_until_done(
        simulation.recipients,
        campaign_id,
        RUN_DATE,
        stand_ins.flaky,
        simulation.log,
        stand_ins.SIMULATION_SETTINGS,
    )
    attempts_df = union_by_name(
        result.batched_renters().withColumn("delivered_in_round", F.lit(round_number))
        for round_number, result in enumerate(results, 1)
    )
    return attempts_df.filter(F.col("outcome") == SENT).select(
        "renter_id", "delivered_in_round", "batch_index"
    )


def replay_failed_batches(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay every campaign's failed sends to the flaky provider, and count acceptances and log entries per renter."""
    table_names = ("sent_log", "send_attempts", "renter_profiles", "suppression_list")
    folder, (base_log_df, *tables) = create_workspace(spark, "rehearsal"), read_tables(
        spark, data_dir, *table_names
    )
    sent_log = SentLog(folder / "sent_log", base_log_df)
    call_log = ProviderCallLog(folder / "provider")
    outcomes_df = replay_failures(
        *tables,
        run_date,
        call_log.watching(stand_ins.flaky),
        sent_log,
        stand_ins.SIMULATION_SETTINGS,
    )
    log_counts_df = (
        sent_log.table.read()
        .groupBy(*SENT_LOG_KEY)
        .agg(F.count("*").alias("times_logged"))
    )
    return (
        outcomes_df.join(call_log.per_renter("campaign_id"), list(SENT_LOG_KEY), "left")
        .join(log_counts_df, list(SENT_LOG_KEY), "left")
        .select(
            *outcomes_df.columns,
            *(
                F.zeroifnull(name).alias(name)
                for name in ("times_accepted", "times_logged")
            ),
        )
    )


def rate_limited_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    calls_per_second: int = 400,
) -> DataFrame:
    """Send from every core to a provider that enforces a global rate limit.

    Returns one row per batch: its outcome, how often it was rate-limited, and the peak provider load across
    the seconds in which it was attempted. The lanes throttle themselves, so no batch should be rejected.
    """
    simulation = _Rehearsal.of(spark, data_dir, campaign_id)
    rate_limit = RateLimit(calls_per_second)
    provider = stand_ins.make_rate_limited_provider(
        rate_limit, simulation.folder / "counters"
    )
    result = simulation.send(provider, rate_limit=rate_limit, retry=RetryPolicy())
    calls_df = result.calls().withColumn(
        "second", F.window("attempted_at", "1 second")["start"]
    )
    return (
        calls_df.join(calls_df.groupBy("second").count(), "second")
        .groupBy("batch_index", "batch_size")
        .agg(
            F.bool_or(is_accepted()).alias("delivered"),
            F.count_if(is_rate_limited()).alias("times_refused"),
            F.max("count").alias("calls_that_second"),
            (F.max("count") <= calls_per_second).alias("within_limit"),
        )
    )


def priority_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    run_date: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Batch the day's unsent audience by descending score, so an interrupted send covers the highest scores first."""
    renter_data = read_renter_data(spark, data_dir)
    scores_df = read_scores(spark, data_dir, SCORE_TABLE)
    sent_df = get_sent_renters(read_table(spark, data_dir, "sent_log"), campaign_id)
    return plan_batches_by_score(
        select_scored_renters(renter_data, scores_df, run_date, threshold),
        sent_df,
        batch_size,
    )
