"""Strict JSON parsing that accepts only a single standards-compliant object.

Spark's JSON functions ignore trailing content, coerce numbers to strings and do not keep the last value
of a duplicate key. A sent log with concatenated documents or numeric IDs must be treated as corrupt,
so sent logs and provider responses are parsed with Python's decoder, one Arrow batch at a time.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_CAMPAIGN_LISTS_TYPE = pa.list_(
    pa.struct([("campaign_id", pa.string()), ("renter_ids", pa.list_(pa.string()))])
)


def parse_campaign_lists(body_col: Column | str) -> Column:
    """Parse a sent-log document into campaigns with deduplicated renter IDs. Return null if it is invalid."""

    @F.arrow_udf("array<struct<campaign_id: string, renter_ids: array<string>>>")
    def parse_sent_logs(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_campaign_lists(text) for text in bodies.to_pylist()],
            _CAMPAIGN_LISTS_TYPE,
        )

    return parse_sent_logs(body_col)


def extract_error_code(body_col: Column | str) -> Column:
    """Extract ``error.code`` from a provider response. Return null for invalid JSON or a missing or non-string code."""

    @F.arrow_udf("string")
    def parse_error_codes(bodies: pa.Array) -> pa.Array:
        # An outage produces many identical responses, so parse each distinct body only once.
        encoded_bodies = bodies.dictionary_encode()
        codes = pa.array(
            [
                _extract_error_code(text)
                for text in encoded_bodies.dictionary.to_pylist()
            ],
            pa.string(),
        )
        return codes.take(encoded_bodies.indices)

    return parse_error_codes(body_col)


def _parse_campaign_lists(text: str | None) -> list[tuple[str, list[str]]] | None:
    document = _parse_object(text)
    if document is None or not all(map(_is_string_list, document.values())):
        return None
    if "\\u" in text:
        document = {
            _replace_lone_surrogates(key): map(_replace_lone_surrogates, ids)
            for key, ids in document.items()
        }
    return [(key, list(dict.fromkeys(ids))) for key, ids in document.items()]


def _extract_error_code(text: str | None) -> str | None:
    match _parse_object(text):
        case {"error": {"code": str(code)}}:
            return _replace_lone_surrogates(code)
    return None


def _parse_object(text: str | None) -> dict | None:
    try:
        # Numeric values are never used; parsing them as floats avoids Python's integer string length limit.
        value = json.loads(
            text or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _is_string_list(value: object) -> bool:
    return isinstance(value, list) and set(map(type, value)) <= {str}


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return (
        text
        if text.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
    )
