"""Daily campaign pipeline: check score freshness, snapshot the audience, validate its size, send, and report.

These functions are scheduler-agnostic and never wait for inputs: if scores are missing, the run
returns that status. Rerunning a date sends only to recipients who have not been messaged yet.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.delivery.events import write_events
from rekindle.delivery.history import (
    ALREADY_DONE,
    AUDIENCE,
    COMPLETED,
    ERROR,
    FRESHNESS,
    MODEL_MISSING,
    REPORT,
    SEND,
    SKIPPED,
    VALIDATE,
    WAITING,
    RunTimer,
    RunResult,
    build_attempt_rows,
)
from rekindle.delivery.provider import Provider
from rekindle.delivery.sender import ProviderOutage, SendResult, send_campaign
from rekindle.delivery.settings import DEFAULT_SETTINGS, SendSettings
from rekindle.operators.alerts import (
    SUMMARY_FORMAT,
    Notification,
    alert_table,
    emit_notifications,
)
from rekindle.operators.audience import (
    CONTACT_COLUMNS,
    DEFAULT_RULES,
    AudienceRules,
    select_scored_audience,
)
from rekindle.operators.gates import SizeGuard, is_model_fresh
from rekindle.operators.reports import report_table, segment_report_table
from rekindle.operators.scores import (
    DEFAULT_THRESHOLD,
    SCHEDULED_START,
    filter_scores_for_day,
)
from rekindle.operators.sent_log import SentLog
from rekindle.operators.snapshots import AudienceSnapshots
from rekindle.session import run_concurrently
from rekindle.sources.folders import Folder, folder_name
from rekindle.sources.inputs import RenterData, create_local_dataframe
from rekindle.sources.schemas import (
    RUN_HISTORY_SCHEMA,
    RUN_REPORTS_SCHEMA,
    SEND_ATTEMPTS_SCHEMA,
)
from rekindle.sources.tables import AppendTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CampaignState:
    """Persistent state for daily runs, stored under one folder.

    ``earlier_sends`` and ``earlier_reports`` are read-only inputs included when reading the sent log and
    the report table. Use them for external history, or for the production tables during a dry run.
    """

    folder: Folder
    earlier_sends: DataFrame | None = None
    earlier_reports: DataFrame | None = None

    @property
    def sent_log(self) -> SentLog:
        return SentLog(self.folder / "sent_log", self.earlier_sends)

    @property
    def reports(self) -> AppendTable:
        return report_table(self.folder / "campaign_runs", self.earlier_reports)

    @property
    def segment_reports(self) -> AppendTable:
        return segment_report_table(self.folder / "segment_runs")

    @property
    def attempts(self) -> AppendTable:
        return AppendTable(
            self.folder / "send_attempts",
            SEND_ATTEMPTS_SCHEMA,
            ["request_id"],
            partition="run_date",
        )

    @property
    def history(self) -> AppendTable:
        return AppendTable(
            self.folder / "run_history",
            RUN_HISTORY_SCHEMA,
            ["run_id"],
            partition="run_date",
        )

    @property
    def alerts(self) -> AppendTable:
        return alert_table(self.folder / "alerts")

    @property
    def events(self) -> Folder:
        return self.folder / "events"

    @property
    def audiences(self) -> Folder:
        return self.folder / "audiences"

    def snapshots(self, owner_id: str) -> AudienceSnapshots:
        """Return the audience snapshots for a segment or a standalone campaign."""
        return AudienceSnapshots(self.audiences / folder_name(owner_id))


@dataclass(frozen=True)
class Schedule:
    """The daily start time (UTC), score freshness timeout and completion SLA.

    With ``once``, the run is safe to invoke repeatedly: it is a no-op after the size guard has evaluated the
    date, and emits each kind of notification at most once per date.
    """

    start: timedelta = SCHEDULED_START
    freshness_wait: timedelta = timedelta(hours=2)
    time_limit: timedelta = timedelta(hours=3)
    once: bool = False

    def awaits_scores(self, run_date: date, now: datetime | None) -> bool:
        return (
            now is not None
            and now
            < datetime.combine(run_date, time()) + self.start + self.freshness_wait
        )

    def is_overdue(self, run_date: date, now: datetime | None) -> bool:
        return (
            now is not None
            and now > datetime.combine(run_date, time()) + self.start + self.time_limit
        )


@dataclass(frozen=True)
class DailyRun:
    """The daily pipeline, configured with a state store and a message provider."""

    state: CampaignState
    provider: Provider
    settings: SendSettings = DEFAULT_SETTINGS
    rules: AudienceRules = DEFAULT_RULES
    guard: SizeGuard = SizeGuard()
    canary: bool = False
    schedule: Schedule = Schedule()

    def run(
        self,
        campaign_id: str,
        run_date: date,
        data: RenterData,
        scores: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        min_score_rows: int = 0,
        now: datetime | None = None,
    ) -> RunResult:
        """Run one campaign for ``run_date``. Pipeline errors are re-raised after alerting on-call.

        If ``now`` (UTC) is given, scores with later timestamps are ignored, missing scores return 'waiting' without
        an alert until the freshness deadline, and exceeding the time limit emits an SLA miss notification.
        """
        if not 0 <= threshold <= 1:
            raise ValueError(
                f"the threshold must be a probability from 0 to 1, not {threshold}"
            )
        timer = RunTimer(now)
        result = RunResult(campaign_id, run_date, MODEL_MISSING)
        try:
            with timer.task(FRESHNESS):
                if self.schedule.once and self._was_judged(campaign_id, run_date):
                    return replace(result, status=ALREADY_DONE)
                scores = filter_scores_for_day(scores, run_date, now)
                is_fresh, baselines = run_concurrently(
                    scores.sparkSession,
                    lambda: is_model_fresh(scores, run_date, min_score_rows),
                    lambda: self.guard.baselines(
                        self.recent_reports(run_date), [campaign_id], run_date
                    ),
                )
                if not is_fresh and self.schedule.awaits_scores(run_date, now):
                    return replace(result, status=WAITING)
                result = replace(result, baseline=baselines[campaign_id])
            if is_fresh:
                with timer.task(AUDIENCE):
                    snapshots = self.state.snapshots(campaign_id)
                    snapshots.stage(
                        run_date,
                        select_scored_audience(
                            data, scores, run_date, threshold, self.rules
                        ),
                    )
                    result = replace(
                        result, audience_size=snapshots.read(run_date).count()
                    )
                with timer.task(SEND):
                    result = self.deliver(result, snapshots)
            if result.status == COMPLETED:
                with timer.task(REPORT):
                    report = create_local_dataframe(
                        scores.sparkSession, [result.as_row()], RUN_REPORTS_SCHEMA
                    )
                    self.state.reports.insert_new(report, [run_date])
        except Exception as error:
            self.conclude(
                [
                    replace(
                        result,
                        status=ERROR,
                        last_task=timer.last_task,
                        error=format_error(error),
                    )
                ],
                timer,
            )
            raise
        self.conclude([result], timer)
        return result

    def recent_reports(self, run_date: date) -> DataFrame:
        """Read the reports in the size guard's baseline lookback window."""
        return self.state.reports.read(
            [
                run_date - timedelta(offset + 1)
                for offset in range(self.guard.baseline_days)
            ]
        )

    def deliver(self, staged: RunResult, snapshots: AudienceSnapshots) -> RunResult:
        """Send to the audience snapshot if the size and baseline in ``staged`` pass the size guard."""
        campaign_id = staged.campaign_id
        run_date = staged.run_date
        size_status = self.guard.verdict(staged.audience_size, staged.baseline)
        logger.info(
            "%s %s: %d rows are %s",
            campaign_id,
            run_date,
            staged.audience_size,
            size_status,
        )
        if size_status != "ok":
            return replace(staged, status=size_status, last_task=VALIDATE)
        payload_cols = dict.fromkeys(
            filter(None, [*CONTACT_COLUMNS, self.settings.priority])
        )
        recipients = snapshots.read(run_date).select(*payload_cols)
        sent_log = self.state.sent_log
        options = dict(
            canary=self.canary,
            on_abort=lambda receipts: self._store_attempts(receipts, run_date),
        )
        try:
            result = send_campaign(
                recipients,
                campaign_id,
                run_date,
                self.provider,
                sent_log,
                self.settings,
                **options,
            )
        except ProviderOutage as outage:
            self._record_calls(outage.result)
            raise
        self._record_calls(result)
        return replace(
            staged, status=COMPLETED, last_task=REPORT, summary=result.summary
        )

    def conclude(self, results: Sequence[RunResult], timer: RunTimer) -> None:
        """Notify on-call and record each campaign's run history, ignoring no-op results. All must share a run date."""
        by_campaign = defaultdict(list)
        for result in results:
            if result.state:
                by_campaign[result.campaign_id].append(result)
        if not by_campaign:
            return
        run_date = results[0].run_date
        notifications = [
            _build_notice(result) for group in by_campaign.values() for result in group
        ]
        history_rows = [timer.record(group) for group in by_campaign.values()]
        if timer.now and self.schedule.is_overdue(
            run_date, history_rows[0]["finished_at"]
        ):
            notifications += [
                Notification(
                    "sla_miss",
                    campaign_id,
                    f"not done within {self.schedule.time_limit}",
                )
                for campaign_id in by_campaign
            ]
        emit_notifications(
            self.state.alerts, run_date, notifications, once_per_kind=self.schedule.once
        )
        self.state.history.append(
            create_local_dataframe(
                self.state.folder.spark, history_rows, RUN_HISTORY_SCHEMA
            ).coalesce(1),
            [run_date],
        )

    def _was_judged(self, campaign_id: str, run_date: date) -> bool:
        is_size_checked = (F.col("run_state") == "success") | (
            F.try_element_at("tasks", F.lit(-1))["task_name"] == VALIDATE
        )
        return (
            not self.state.history.read([run_date])
            .filter((F.col("campaign_id") == campaign_id) & is_size_checked)
            .isEmpty()
        )

    def _record_calls(self, result: SendResult) -> None:
        run_concurrently(
            self.state.folder.spark,
            lambda: write_events(result, self.state.events),
            lambda: self._store_attempts(result.batches, result.run_date),
        )

    def _store_attempts(self, receipts: DataFrame, run_date: date) -> None:
        self.state.attempts.append(
            build_attempt_rows(receipts, run_date, self.settings.retry), [run_date]
        )


def format_error(error: Exception) -> str:
    """Format an exception as a single line for an alert."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def _build_notice(result: RunResult) -> Notification:
    summary = result.summary
    segment_suffix = (
        "" if result.segment_id is None else f" segment={result.segment_id}"
    )
    if result.status == COMPLETED:
        detail = SUMMARY_FORMAT % (
            summary.total_sent,
            summary.total_failed,
            summary.total_skipped,
        )
        return Notification(
            "summary",
            result.campaign_id,
            detail + segment_suffix,
            summary.elapsed_seconds,
        )
    cause = (
        result.error
        or f"audience_size={result.audience_size} baseline={result.baseline}"
    )
    kind = "skip" if result.status == SKIPPED else "failure"
    return Notification(
        kind, result.campaign_id, f"{result.status}{segment_suffix} {cause}"
    )
