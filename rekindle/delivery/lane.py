"""Executor-side delivery: send the batches of one partition (lane) in order and write a receipt for each."""

import random
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, chain, groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from rekindle.delivery.pacing import AdaptiveRateLimiter
from rekindle.delivery.provider import Provider, Request
from rekindle.delivery.settings import RateLimit, SendSettings
from rekindle.functions.status import ACCEPTED, RATE_LIMITED
from rekindle.functions.time import utc_now
from rekindle.sources.folders import folder_name
from rekindle.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, columns
from rekindle.sources.task_files import TaskFolder

SENT, FAILED, HALTED = "sent", "failed", "halted"
RECEIPTS = "receipts"
SUPERSEDED = "_SUPERSEDED"
OWNER = "_OWNER"

CALL_SCHEMA = columns(
    attempt=INT,
    attempted_at=STRING,
    status_code=INT,
    response_body=STRING,
    error_type=STRING,
    error=STRING,
    elapsed_ms=DOUBLE,
    max_wait_seconds=DOUBLE,
    wait_seconds=DOUBLE,
)
RECEIPT_SCHEMA = columns(
    campaign_id=STRING,
    batch_index=LONG,
    renter_ids=ArrayType(STRING),
    outcome=STRING,
    calls=ArrayType(CALL_SCHEMA),
    elapsed_ms=DOUBLE,
    breaker_open=BOOLEAN,
)
_RECEIPTS_PER_CHUNK = 256


@dataclass(frozen=True)
class PartitionSender:
    """A ``mapInArrow`` function that takes recipients sorted by batch and yields one receipt per batch.

    Each task gets its own copy. A retried task takes ownership of the partition and skips batches that have
    a receipt from an earlier attempt. If ``campaign_id`` is None, it is read from each row.
    """

    campaign_id: str | None
    provider: Provider
    settings: SendSettings
    journal: TaskFolder
    share: RateLimit | None = None
    halted: bool = False

    def __call__(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self._receipts.write_record(OWNER, _get_task_metadata())
        rows = chain.from_iterable(
            _iter_batched_recipients(chunk, self.campaign_id) for chunk in chunks
        )
        for receipts in batched(self._work_through(rows), _RECEIPTS_PER_CHUNK):
            yield pa.RecordBatch.from_pylist(receipts, to_arrow_schema(RECEIPT_SCHEMA))

    @cached_property
    def _receipts(self) -> TaskFolder:
        return self.journal / RECEIPTS / f"lane-{TaskContext.get().partitionId()}"

    @cached_property
    def _pacer(self) -> AdaptiveRateLimiter | None:
        return self.share and AdaptiveRateLimiter(self.share)

    def _work_through(self, rows: Iterator[tuple[str, int, dict]]) -> Iterator[dict]:
        consecutive_failures = 0
        breaker_open = self.halted
        for (campaign_id, batch_index), batch_rows in groupby(rows, itemgetter(0, 1)):
            request = Request(
                campaign_id, list(map(itemgetter(2), batch_rows)), batch_index, 1
            )
            filename = f"{folder_name(campaign_id)}-{batch_index}.json"
            receipt = {
                "campaign_id": campaign_id,
                "batch_index": batch_index,
                "renter_ids": request.renter_ids,
            }
            if breaker_open:
                receipt["outcome"] = HALTED
            elif filename in self._receipts:
                receipt = self._receipts.read_record(filename)
            else:
                if self.settings.at_most_once:
                    self._receipts.write_record(filename, {**receipt, "outcome": SENT})
                receipt.update(self._deliver(request))
                self._receipts.write_record(filename, receipt)
            consecutive_failures = (
                0 if receipt["outcome"] == SENT else consecutive_failures + 1
            )
            breaker_open = (
                breaker_open or consecutive_failures == self.settings.breaker_failures
            )
            yield {**receipt, "breaker_open": breaker_open}

    def _deliver(self, request: Request) -> dict:
        """Send one batch, retrying rate-limited calls with backoff up to the retry limit."""
        retry_policy = self.settings.retry
        start_time = time.monotonic()
        calls = []
        for attempt in range(1, retry_policy.max_calls + 1):
            calls.append(call := self._call(replace(request, attempt=attempt)))
            if call["status_code"] != RATE_LIMITED or attempt == retry_policy.max_calls:
                break
            max_backoff = retry_policy.longest_wait(attempt)
            call.update(
                max_wait_seconds=max_backoff,
                wait_seconds=random.uniform(0.0, max_backoff),
            )
            retry_policy.sleep(call["wait_seconds"])
        outcome = SENT if calls[-1]["status_code"] in ACCEPTED else FAILED
        return {
            "outcome": outcome,
            "calls": calls,
            "elapsed_ms": _elapsed_ms(start_time),
        }

    def _call(self, request: Request) -> dict:
        """Call the provider once. A provider exception fails only this batch."""
        if self._pacer:
            self._pacer.wait_for_turn()
        # Fence off zombie tasks: an executor that Spark marked as lost may still run alongside its replacement.
        if (
            SUPERSEDED in self.journal
            or self._receipts.read_record(OWNER) != _get_task_metadata()
        ):
            raise RuntimeError(
                f"{request.campaign_id}: a newer send or task has taken over from this one"
            )
        start_time = time.monotonic()
        attempted_at = utc_now().isoformat(timespec="microseconds")
        call = {
            "attempt": request.attempt,
            "attempted_at": attempted_at,
            "status_code": None,
        }
        try:
            response = self.provider(request)
            # Record the status first so an error reading the body cannot fail an accepted batch.
            call["status_code"] = int(response.status_code)
            call["response_body"] = _to_log_string(response.body)
        except Exception as error:
            call.update(error_type=type(error).__name__, error=_to_log_string(error))
        if self._pacer:
            self._pacer.answered(refused=call["status_code"] == RATE_LIMITED)
        return {**call, "elapsed_ms": _elapsed_ms(start_time)}


def _iter_batched_recipients(
    chunk: pa.RecordBatch, campaign_id: str | None
) -> Iterator[tuple[str, int, dict]]:
    """Iterate over ``(campaign_id, batch_index, recipient)`` tuples, one per row.

    Converting by column, with strings going through NumPy, is much faster than converting by row.
    """
    recipients = chunk["recipient"]
    field_names = [field.name for field in recipients.type]
    column_values = [
        (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_string(column.type)
            else column.to_pylist()
        )
        for column in recipients.flatten()
    ]
    campaign_ids = (
        chunk["campaign_id"].to_numpy(zero_copy_only=False)
        if campaign_id is None
        else repeat(campaign_id)
    )
    return zip(
        campaign_ids,
        chunk["batch_index"].to_numpy().tolist(),
        (dict(zip(field_names, row)) for row in zip(*column_values)),
    )


def _get_task_metadata() -> dict:
    return {"task": TaskContext.get().taskAttemptId()}


def _elapsed_ms(start_time: float) -> float:
    return round(1000 * (time.monotonic() - start_time), 2)


def _to_log_string(value: object) -> str | None:
    return None if value is None else str(value).encode(errors="replace").decode()
