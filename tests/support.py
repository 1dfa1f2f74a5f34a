"""Helpers for building test DataFrames and comparing results. All ids and contact details are synthetic."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rekindle.sources.inputs import RenterData, create_local_dataframe
from rekindle.sources.schemas import TABLE_SCHEMAS

RUN_DATE = date(2025, 4, 29)
MIDNIGHT = datetime(2025, 4, 29)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)

# Disable auto-broadcast joins and AQE partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def table(name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return create_local_dataframe(
        SparkSession.active(), list(rows), TABLE_SCHEMAS[name]
    )


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(rows.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def profile(renter_id: str | None, **overrides) -> dict:
    """Build a profile that passes every eligibility rule, then apply ``overrides``."""
    defaults = dict(
        renter_id=renter_id,
        email=f"{renter_id}@mail.example",
        phone="+9990001",
        last_login=datetime(2025, 1, 15, 10),
        subscription_status="churned",
        sms_consent=True,
    )
    return defaults | overrides


def events(
    renter_id: str | None, count: int = 3, at=MIDNIGHT - 10 * DAY, kind="search"
) -> list[dict]:
    """Build ``count`` identical activity events."""
    return [dict(renter_id=renter_id, event_type=kind, event_timestamp=at)] * count


def score(
    renter_id: str | None,
    probability: float | None,
    at=MIDNIGHT + 4 * HOUR,
    version="v1",
) -> dict:
    """Build a score record, timestamped an hour before the run by default."""
    return dict(
        renter_id=renter_id,
        predicted_conversion_probability=probability,
        model_version=version,
        scored_at=at,
    )


def make_call_record(
    request_id: int, status_code: int | None = 200, **overrides
) -> dict:
    """Build a first-attempt provider call record with its own batch id, then apply ``overrides``."""
    defaults = dict(
        campaign_id="spring",
        run_date=RUN_DATE,
        attempt=1,
        batch_size=1,
        attempted_at=MIDNIGHT + 5 * HOUR,
    )
    return (
        defaults
        | dict(request_id=request_id, batch_id=request_id, status_code=status_code)
        | overrides
    )


def segment(segment_id: str, **overrides) -> dict:
    """Build a valid segment registry entry with its own campaign, then apply ``overrides``."""
    defaults = dict(
        id=segment_id,
        campaign_id=segment_id,
        sql_template="scored.sql",
        model_table="ml.scores",
        model_version_pin=None,
        threshold=0.3,
        freshness_sla=2.0,
        on_model_missing="wait",
    )
    return defaults | overrides


def make_renter_data(
    profiles: list[dict], activity: list[dict] | None = None, suppressions=()
) -> RenterData:
    """Build ``RenterData``. If ``activity`` is omitted, each renter gets the minimum required searches."""
    if activity is None:
        activity = [
            event
            for renter_id in {row["renter_id"] for row in profiles}
            for event in events(renter_id)
        ]
    return RenterData(
        table("renter_profiles", profiles),
        table("renter_activity", activity),
        table("suppression_list", suppressions),
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, preserving row order."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _get_sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str = "renter_id") -> list:
    """Collect one column as a sorted list, nulls first."""
    return [value for (value,) in rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a metric (records written by default) over all shuffles in its plan."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert _get_element_type(left.type) == _get_element_type(right.type), left.name
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_get_sorted_rows(actual), _get_sorted_rows(expected)):
        assert all(map(_values_match, left, right)), f"{left} is not {right}"


@contextmanager
def session_settings(settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings on the active session."""
    conf = SparkSession.active().conf
    original_settings = {name: conf.get(name) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def _get_element_type(kind: pa.DataType) -> pa.DataType:
    return kind.value_type if pa.types.is_list(kind) else kind


def _get_sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
