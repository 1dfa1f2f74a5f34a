"""Rate limiting that keeps parallel tasks within a shared limit without coordination."""

import time
from collections import deque

from rekindle.delivery.settings import RateLimit

# Each throttled call halves the rate, down to this fraction; any other call restores 1/20 of the full rate.
_MIN_RATE_FACTOR = 1 / 32
_RATE_RECOVERY_STEP = 1 / 20


class AdaptiveRateLimiter:
    """Spaces one partition's calls evenly within its share of the rate limit, and backs off when throttled.

    A provider may throttle calls below its stated limit, for example when other clients share the account.
    """

    def __init__(self, partition_limit: RateLimit) -> None:
        self._share = partition_limit
        self._pace = 1.0
        # Delay the first call too: a previous wave or a lost task may have just called the provider.
        self._last_start = time.monotonic()
        self._recent_ends: deque[float] = deque(maxlen=partition_limit.calls)

    def wait_for_turn(self) -> None:
        """Block until the rate limit allows the next call."""
        next_start = self._last_start + self._share.seconds / (
            self._share.calls * self._pace
        )
        if len(self._recent_ends) == self._share.calls:
            # The provider counts a call at an unknown point before responding, so base the window on completion times.
            next_start = max(next_start, self._recent_ends[0] + self._share.seconds)
        time.sleep(max(0.0, next_start - time.monotonic()))
        self._last_start = time.monotonic()

    def answered(self, refused: bool) -> None:
        """Record a completed call and adjust the rate. ``refused`` means the call was throttled."""
        self._recent_ends.append(time.monotonic())
        self._pace = (
            max(self._pace / 2, _MIN_RATE_FACTOR)
            if refused
            else min(self._pace + _RATE_RECOVERY_STEP, 1.0)
        )
