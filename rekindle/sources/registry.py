"""Reader for a version-controlled YAML segment registry."""

from pyspark.sql import DataFrame, SparkSession

from rekindle.sources.inputs import create_local_dataframe
from rekindle.sources.schemas import DOUBLE, REGISTRY_SCHEMA, SchemaMismatchError


def parse_registry(spark: SparkSession, yaml_text: str) -> DataFrame:
    """Parse the entries under a YAML document's top-level ``segments`` key into a registry DataFrame.

    Every entry must define all eight keys with values of the correct type; null values are left for
    ``validate_registry`` to report. Requires PyYAML.
    """
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading a YAML registry needs PyYAML: install rekindle[yaml]"
        ) from error

    match yaml.safe_load(yaml_text):
        case {"segments": list(entries)}:
            rows = [
                _validate_entry(entry_number, entry)
                for entry_number, entry in enumerate(entries, 1)
            ]
            return create_local_dataframe(spark, rows, REGISTRY_SCHEMA)
    raise SchemaMismatchError(
        "segment registry: expected a list under the top-level key 'segments'"
    )


def _validate_entry(entry_number: int, entry: object) -> dict:
    if not isinstance(entry, dict):
        raise SchemaMismatchError(
            f"segment registry: entry {entry_number} is not a mapping"
        )
    for field in REGISTRY_SCHEMA:
        if field.name not in entry:
            raise SchemaMismatchError(
                f"segment registry: entry {entry_number} lacks {field.name}"
            )
        value = entry[field.name]
        if value is not None and type(value) not in (
            (int, float) if field.dataType == DOUBLE else (str,)
        ):
            raise SchemaMismatchError(
                f"segment registry: entry {entry_number} has {value!r} as its {field.name}"
            )
    return entry
