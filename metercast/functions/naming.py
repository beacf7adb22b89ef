"""Helpers for building columns from Python dictionaries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays


def alias_columns(columns: dict[str, Column], prefix: str = "") -> list[Column]:
    """Alias each column to its key, with an optional prefix, for use in ``select`` or ``agg``."""
    return [column.alias(prefix + name) for name, column in columns.items()]


def literal_map(values: dict[str, object]) -> Column:
    """Build a map literal from a dictionary whose values all have the same type."""
    return map_from_arrays(lit(list(values)), lit(list(values.values())))
