"""Column expressions for handling nulls and NaN and for building label arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so it would otherwise exceed any threshold."""
    return F.nanvl(value, F.lit(None).cast("double"))


def to_decimal(value: Column) -> Column:
    """Cast an integer to a decimal wide enough to be squared without overflow or precision loss."""
    return value.cast("decimal(38,0)")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in mapping order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
