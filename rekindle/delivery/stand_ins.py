"""Stub providers for simulating a send and its failure handling on real recipient lists without sending messages.

Tasks do not share memory, so each response depends only on the request or on shared storage.
"""

import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rekindle.delivery.provider import Provider, Reply, Request
from rekindle.delivery.settings import RateLimit, RetryPolicy, SendSettings
from rekindle.functions.status import is_accepted
from rekindle.sources.folders import Folder
from rekindle.sources.schemas import INT, STRING, columns
from rekindle.sources.task_files import TaskFolder

# Status codes by attempt for six consecutive batches. Each batch's last status repeats, and None raises an exception.
FLAKY_STATUS_SEQUENCES = ((429, 429, 200), (500,), (200,), (None,), (429,), (202,))

# Stubs need no recovery time, so backoff delays are sampled and recorded without sleeping.
SIMULATION_SETTINGS = SendSettings(retry=RetryPolicy(sleep=lambda seconds: None))


def accepting(request: Request) -> Reply:
    """Accept every batch."""
    return _build_stub_response(200)


def flaky(request: Request) -> Reply:
    """Cycle through ``FLAKY_STATUS_SEQUENCES`` by batch index. Half of the batches eventually succeed."""
    status_codes = FLAKY_STATUS_SEQUENCES[
        request.batch_index % len(FLAKY_STATUS_SEQUENCES)
    ]
    status = status_codes[min(request.attempt, len(status_codes)) - 1]
    if status is None:
        raise ConnectionError("stand-in provider: connection reset")
    return _build_stub_response(status)


def make_unavailable_provider(batch_index: int) -> Provider:
    """Return a provider that accepts batches before ``batch_index`` and responds with 503 to the rest."""
    return lambda request: _build_stub_response(
        200 if request.batch_index < batch_index else 503
    )


def make_crashing_provider(batch_index: int, crash_marker_dir: Folder) -> Provider:
    """Return a provider that accepts batches before ``batch_index`` and exits the worker process on any other.

    It writes a marker file first, so the simulated crash can be distinguished from an unexpected one.
    """
    marker_dir = TaskFolder(crash_marker_dir.uri)

    def provider(request: Request) -> Reply:
        if request.batch_index >= batch_index:
            marker_dir.write_record(f"{request.batch_index}.json", {})
            raise SystemExit("stand-in provider: the worker process is ending")
        return _build_stub_response(200)

    return provider


def make_rate_limited_provider(rate_limit: RateLimit, counter_dir: Folder) -> Provider:
    """Return a provider that counts all tasks' calls per fixed window and responds with 429 above ``rate_limit``."""
    base_dir = TaskFolder(counter_dir.uri)

    def provider(request: Request) -> Reply:
        window_dir = base_dir / str(int(time.time() / rate_limit.seconds))
        window_dir.write_record(f"{uuid4().hex}.json", {})
        return _build_stub_response(
            429 if window_dir.count_records() > rate_limit.calls else 200
        )

    return provider


@dataclass(frozen=True)
class ProviderCallLog:
    """A provider-side request log, used to reconcile a send's own records."""

    folder: Folder

    def watching(self, provider: Provider, run: int = 1) -> Provider:
        """Wrap ``provider`` to record every call that returns a response, tagged with the ``run`` number."""
        calls_dir = TaskFolder(self.folder.uri)

        def call_and_record(request: Request) -> Reply:
            response = provider(request)
            call = {
                "run": run,
                "status_code": response.status_code,
                "renter_ids": request.renter_ids,
            }
            calls_dir.write_record(
                f"{uuid4().hex}.json", {**call, "campaign_id": request.campaign_id}
            )
            return response

        return call_and_record

    def per_renter(self, *extra_group_columns: str) -> DataFrame:
        """Aggregate calls per renter into ``times_offered``, ``times_accepted`` and the first ``accepted_in_run``."""
        schema = columns(
            campaign_id=STRING, run=INT, status_code=INT, renter_ids=ArrayType(STRING)
        )
        return (
            self.folder.spark.read.json(
                self.folder.create().path, schema, mode="FAILFAST"
            )
            .withColumn("renter_id", F.explode("renter_ids"))
            .groupBy(*extra_group_columns, "renter_id")
            .agg(
                F.count("*").alias("times_offered"),
                F.count_if(is_accepted()).alias("times_accepted"),
                F.min(F.when(is_accepted(), F.col("run"))).alias("accepted_in_run"),
            )
        )

    def audit(self, expected_df: DataFrame, logged_df: DataFrame) -> DataFrame:
        """Return ``times_accepted`` and ``times_logged`` for each expected or attempted renter; both should be 1."""
        logged_counts_df = logged_df.groupBy("renter_id").agg(
            F.count("*").alias("times_logged")
        )
        count_columns = [
            F.zeroifnull(name).alias(name)
            for name in ("times_accepted", "times_logged")
        ]
        return (
            expected_df.join(self.per_renter(), "renter_id", "full")
            .join(logged_counts_df, "renter_id", "left")
            .select("renter_id", *count_columns, "accepted_in_run")
        )


def _build_stub_response(status: int) -> Reply:
    return Reply(status, f'{{"stand_in": true, "status": {status}}}')
