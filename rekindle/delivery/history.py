"""Run results, and the run history and send attempt rows consumed by the monitoring jobs."""

import secrets
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import rekindle
from rekindle.delivery.lane import SENT
from rekindle.delivery.sender import SendSummary
from rekindle.delivery.settings import RetryPolicy
from rekindle.functions.time import utc_now
from rekindle.sources.schemas import SEND_ATTEMPTS_SCHEMA, SEND_TOTALS_SCHEMA

# Terminal run statuses, in addition to 'empty' and 'anomalous' from the audience size check.
COMPLETED = "completed"
SKIPPED = "skipped"
MODEL_MISSING = "model_missing"
ERROR = "error"
# Statuses of no-op invocations, which are not recorded.
WAITING, ALREADY_DONE = "waiting", "already_done"

TASKS = FRESHNESS, AUDIENCE, VALIDATE, SEND, REPORT = (
    "freshness",
    "audience",
    "validate",
    "send",
    "report",
)


@dataclass(frozen=True)
class RunResult:
    """A run's final status and last task. Only 'completed' runs have sent; failed batches do not change that status."""

    campaign_id: str
    run_date: date
    status: str
    last_task: str = FRESHNESS
    audience_size: int = 0
    baseline: float | None = None
    summary: SendSummary = field(default_factory=SendSummary)
    segment_id: str | None = None
    action: str | None = None
    error: str | None = None

    @property
    def state(self) -> str | None:
        """The run state: 'success', 'skipped' or 'failed', or None for a no-op invocation."""
        return {
            COMPLETED: "success",
            SKIPPED: "skipped",
            WAITING: None,
            ALREADY_DONE: None,
        }.get(self.status, "failed")

    def as_row(self) -> dict:
        """Return all fields as a dict, with the send summary flattened into it."""
        row = asdict(self)
        row.update(row.pop("summary"))
        return row


class RunTimer:
    """Tracks task durations for one invocation. Pass ``now`` for a scheduled run, or None for a manual run."""

    def __init__(self, now: datetime | None) -> None:
        self.now, self.last_task = now, FRESHNESS
        self._started_at = now or utc_now()
        self._began = time.monotonic()
        self._seconds: dict[str, float] = {}

    @contextmanager
    def task(self, name: str) -> Iterator[None]:
        self.last_task, start_time = name, time.monotonic()
        try:
            yield
        finally:
            self._seconds[name] = round(time.monotonic() - start_time, 3)

    def record(self, results: Sequence[RunResult]) -> dict:
        """Build one campaign's ``run_history`` row. A task is marked failed if it failed for any segment."""
        summaries = [
            asdict(result.summary) for result in results if result.status == COMPLETED
        ]
        totals = (
            {
                name: sum(summary[name] for summary in summaries)
                for name in SEND_TOTALS_SCHEMA.names
            }
            if summaries
            else None
        )
        durations = self._seconds | (
            {SEND: totals["elapsed_seconds"]} if totals else {}
        )
        executed_tasks = TASKS[
            : 1 + max(TASKS.index(result.last_task) for result in results)
        ]

        def build_task_record(name: str) -> dict:
            states = {
                result.state if result.last_task == name else "success"
                for result in results
            }
            return dict(
                task_name=name,
                task_state=_get_overall_state(states),
                tries=1,
                duration_seconds=durations.get(name, 0.0),
            )

        return dict(
            run_id=secrets.randbits(63),
            campaign_id=results[0].campaign_id,
            run_date=results[0].run_date,
            run_type="scheduled" if self.now else "manual",
            run_state=_get_overall_state({result.state for result in results}),
            started_at=self._started_at,
            finished_at=self._started_at
            + timedelta(seconds=time.monotonic() - self._began),
            release_tag=rekindle.__version__,
            tasks=list(map(build_task_record, executed_tasks)),
            send_totals=totals,
        )


def build_attempt_rows(
    receipts_df: DataFrame, run_date: date, retry_policy: RetryPolicy
) -> DataFrame:
    """Explode one send's receipts into ``send_attempts`` rows, one per provider call.

    Each campaign's IDs start at a random 62-bit offset, so sends avoid collisions without coordination.
    """
    base_id = F.shiftrightunsigned(
        F.xxhash64(F.lit(secrets.token_hex()), "campaign_id"), 2
    )
    batch_index = F.col("batch_index")
    attempt = F.col("attempt")
    is_final_failure = (F.col("outcome") != SENT) & (attempt == F.size("calls"))
    derived_columns = {
        "request_id": base_id + batch_index * retry_policy.max_calls + attempt,
        "run_date": F.lit(run_date),
        "batch_id": base_id + batch_index,
        "batch_size": F.size("renter_ids"),
        "attempted_at": F.col("attempted_at").cast("timestamp_ntz"),
        "renter_ids": F.when(is_final_failure, F.col("renter_ids")),
    }
    calls_df = receipts_df.select(
        "campaign_id",
        "batch_index",
        "renter_ids",
        "outcome",
        "calls",
        F.inline("calls"),
    )
    return calls_df.withColumns(derived_columns).select(*SEND_ATTEMPTS_SCHEMA.names)


def _get_overall_state(states: set[str]) -> str:
    return next(state for state in ("failed", "success", "skipped") if state in states)
