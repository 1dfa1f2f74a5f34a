"""Batching, retry, rate limit and circuit breaker settings for a send."""

import time
from collections.abc import Callable
from dataclasses import dataclass

# The provider's batch size, and the number of consecutive failed batches that should open a circuit breaker.
DEFAULT_BATCH_SIZE = 100
DEFAULT_BREAKER_FAILURES = 5


def require_positive(**values: float | None) -> None:
    """Raise ``ValueError`` if any value is zero or negative. None values are ignored."""
    for name, value in values.items():
        if value is not None and value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff with full jitter. Only rate-limited calls are retried."""

    max_retries: int = 5
    base_seconds: float = 1.0
    max_seconds: float = 30.0
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if min(self.max_retries, self.base_seconds, self.max_seconds) < 0:
            raise ValueError("retries and waits cannot be negative")

    @property
    def max_calls(self) -> int:
        return self.max_retries + 1

    def longest_wait(self, attempt: int) -> float:
        """Return the maximum backoff delay in seconds after the given attempt."""
        return float(min(self.max_seconds, self.base_seconds * 2 ** (attempt - 1)))


@dataclass(frozen=True)
class RateLimit:
    """A limit of ``calls`` calls, including retries, in any window of ``seconds``, across all partitions of a send."""

    calls: int
    seconds: float = 1.0

    def __post_init__(self) -> None:
        require_positive(calls=self.calls, seconds=self.seconds)


@dataclass(frozen=True)
class SendSettings:
    """Configuration for a single send.

    Attributes:
        batch_size: Recipients per call; only the last batch may be smaller.
        lanes: Number of partitions that call the provider in parallel. Defaults to one per cluster core.
            Batches are assigned by index modulo ``lanes`` and sent in order within each partition.
        priority: A recipient column whose highest values are sent first. If unset, recipients are ordered by ID.
        retry: The retry policy for rate-limited calls.
        rate_limit: The provider's rate limit, split evenly across partitions.
        breaker_failures: Consecutive failed batches that open a partition's circuit breaker. Disabled by default.
        wave_batches: Batches per wave, a group of batches that completes before the next group starts.
        at_most_once: Treat a batch as sent if its task fails during the call, instead of retrying it.
            This prevents duplicate messages, but the batch may never be delivered.
    """

    batch_size: int = DEFAULT_BATCH_SIZE
    lanes: int | None = None
    priority: str | None = None
    retry: RetryPolicy = RetryPolicy()
    rate_limit: RateLimit | None = None
    breaker_failures: int | None = None
    wave_batches: int | None = None
    at_most_once: bool = False

    def __post_init__(self) -> None:
        require_positive(
            batch_size=self.batch_size,
            lanes=self.lanes,
            breaker_failures=self.breaker_failures,
            wave_batches=self.wave_batches,
        )


DEFAULT_SETTINGS = SendSettings()
