"""Declared schemas of the input tables. All columns are nullable; timestamps are TIMESTAMP_NTZ values in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Maps a timestamp column to the UTC date column that a large table may be partitioned by.
DATE_PARTITIONS = {"event_timestamp": "event_date", "scored_at": "score_date"}

# (stored, declared) type pairs that the Parquet reader converts losslessly.
_COMPATIBLE_TYPES = {("int", "bigint"), ("timestamp", "timestamp_ntz")}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def validate_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatchError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif (
            actual_type != expected_type
            and (actual_type, expected_type) not in _COMPATIBLE_TYPES
        ):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")


PROFILES_SCHEMA = columns(
    renter_id=STRING,
    email=STRING,
    phone=STRING,
    last_login=TIMESTAMP,
    subscription_status=STRING,
    sms_consent=BOOLEAN,
    email_consent=BOOLEAN,
    dnd_until=TIMESTAMP,
    created_at=TIMESTAMP,
)
ACTIVITY_SCHEMA = columns(
    renter_id=STRING,
    event_type=STRING,
    event_timestamp=TIMESTAMP,
    property_id=STRING,
    channel=STRING,
    utm_source=STRING,
)
SUPPRESSIONS_SCHEMA = columns(
    renter_id=STRING, suppression_reason=STRING, suppressed_at=TIMESTAMP
)
SCORES_SCHEMA = columns(
    renter_id=STRING,
    predicted_conversion_probability=DOUBLE,
    model_version=STRING,
    scored_at=TIMESTAMP,
)
REGISTRY_SCHEMA = columns(
    id=STRING,
    campaign_id=STRING,
    sql_template=STRING,
    model_table=STRING,
    model_version_pin=STRING,
    threshold=DOUBLE,
    freshness_sla=DOUBLE,
    on_model_missing=STRING,
)
SENT_LOG_SCHEMA = columns(campaign_id=STRING, renter_id=STRING, run_date=DATE)
SENT_LOG_FILES_SCHEMA = columns(file_path=STRING, modified_at=TIMESTAMP, body=STRING)
SEND_ATTEMPTS_SCHEMA = columns(
    request_id=LONG,
    campaign_id=STRING,
    run_date=DATE,
    batch_id=LONG,
    attempt=INT,
    batch_size=INT,
    attempted_at=TIMESTAMP,
    status_code=INT,
    elapsed_ms=DOUBLE,
    error_type=STRING,
    response_body=STRING,
    renter_ids=ArrayType(STRING),
)
DELIVERIES_SCHEMA = columns(
    message_id=LONG,
    campaign_id=STRING,
    run_date=DATE,
    renter_id=STRING,
    phone=STRING,
    delivered_at=TIMESTAMP,
    price=DecimalType(9, 4),
)
SEND_TOTALS_SCHEMA = columns(
    total_sent=LONG, total_failed=LONG, total_skipped=LONG, elapsed_seconds=DOUBLE
)
RUN_REPORTS_SCHEMA = StructType(
    [
        *columns(campaign_id=STRING, run_date=DATE, audience_size=LONG),
        *SEND_TOTALS_SCHEMA,
    ]
)
RUN_HISTORY_SCHEMA = columns(
    run_id=LONG,
    campaign_id=STRING,
    run_date=DATE,
    run_type=STRING,
    run_state=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    release_tag=STRING,
    tasks=ArrayType(
        columns(task_name=STRING, task_state=STRING, tries=INT, duration_seconds=DOUBLE)
    ),
    send_totals=SEND_TOTALS_SCHEMA,
)

TABLE_SCHEMAS = {
    "renter_profiles": PROFILES_SCHEMA,
    "renter_activity": ACTIVITY_SCHEMA,
    "suppression_list": SUPPRESSIONS_SCHEMA,
    "renter_send_scores": SCORES_SCHEMA,
    "renter_intent_scores": SCORES_SCHEMA,
    "segment_registry": REGISTRY_SCHEMA,
    "sent_log": SENT_LOG_SCHEMA,
    "sent_log_files": SENT_LOG_FILES_SCHEMA,
    "send_attempts": SEND_ATTEMPTS_SCHEMA,
    "delivery_export": DELIVERIES_SCHEMA,
    "campaign_runs": RUN_REPORTS_SCHEMA,
    "run_history": RUN_HISTORY_SCHEMA,
}
