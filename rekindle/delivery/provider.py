"""The message provider interface: any picklable callable that takes a ``Request`` and returns a ``Reply``."""

import json
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from typing import Any

from rekindle.functions.status import ACCEPTED


@dataclass(frozen=True)
class Request:
    """A single provider request. Each recipient is a dict of all recipient columns; ``attempt`` is 1-based."""

    campaign_id: str
    recipients: list[dict[str, Any]]
    batch_index: int
    attempt: int

    @property
    def renter_ids(self) -> list[str]:
        return [recipient["renter_id"] for recipient in self.recipients]

    @property
    def idempotency_key(self) -> str:
        """A key that is stable across all attempts to send the same batch.

        If a task fails after a call but before writing its receipt, the retried task repeats the call.
        Forward this key so the provider can deduplicate the request.
        """
        return sha256(
            json.dumps([self.campaign_id, self.renter_ids]).encode()
        ).hexdigest()


@dataclass(frozen=True)
class Reply:
    """The provider's HTTP status, plus the response body for logging. A batch succeeds or fails as a whole."""

    status_code: int
    body: str | None = None


Provider = Callable[[Request], Reply]


@dataclass(frozen=True)
class ClientProvider:
    """Adapter for a client whose ``send_batch(campaign_id, recipients)`` returns an HTTP-style response.

    ``connect`` runs once per task, so neither connections nor credentials have to be pickled.
    """

    connect: Callable[[], Any]

    @cached_property
    def _client(self) -> Any:
        return self.connect()

    def __call__(self, request: Request) -> Reply:
        response = self._client.send_batch(request.campaign_id, request.recipients)
        # The status code alone determines the outcome, so the body is only fetched to diagnose failures.
        return Reply(
            response.status_code,
            None if response.status_code in ACCEPTED else _read_error_body(response),
        )


def _read_error_body(response: Any) -> str | None:
    """Return an error response's body for logging, or None if it cannot be read."""
    with suppress(Exception):
        return json.dumps(response.json(), default=str)
    with suppress(Exception):
        return response.text
    return None
