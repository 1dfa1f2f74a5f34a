"""Classify the message provider's HTTP status codes. A null status means the call raised an exception."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCEPTED = range(200, 300)
RATE_LIMITED = 429
SERVER_ERRORS = range(500, 600)


def is_accepted(status_col: str = "status_code") -> Column:
    """Return whether the provider accepted the batch (2xx); never null."""
    return _status_in_range(status_col, ACCEPTED)


def is_rate_limited(status_col: str = "status_code") -> Column:
    """Return whether the call was rate limited (429), the only retryable status; never null."""
    return F.col(status_col).eqNullSafe(RATE_LIMITED)


def is_server_error(status_col: str = "status_code") -> Column:
    """Return whether the provider responded with a server error (5xx); never null."""
    return _status_in_range(status_col, SERVER_ERRORS)


def classify_status(status_col: str = "status_code") -> Column:
    """Map a status code to 'delivered', 'rate_limited', 'exception' or 'failed'."""
    return (
        F.when(is_accepted(status_col), "delivered")
        .when(is_rate_limited(status_col), "rate_limited")
        .when(F.col(status_col).isNull(), "exception")
        .otherwise("failed")
    )


def _status_in_range(status_col: str, codes: range) -> Column:
    return F.col(status_col).isNotNull() & F.col(status_col).between(
        codes[0], codes[-1]
    )
