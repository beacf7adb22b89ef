"""Build error records and enrich them from the error catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, when

from metercast.functions.naming import alias_columns
from metercast.functions.text import render_template, to_printable_ascii
from metercast.names import Status
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

# Defaults for fields that are missing from an error's catalog entry.
CATALOG_DEFAULTS = {
    "error_code": "E9999",
    "severity": "critical",
    "component": "unknown",
}

_ENTITY_ID_TYPES = {
    "task_id": "bigint",
    "request_id": "bigint",
    "customer_id": "string",
    "pod_id": "string",
    "measure_name": "string",
}
ERROR_KEYS = (*_ENTITY_ID_TYPES, "error_type")


def build_error_records(
    df: DataFrame, error_type: Column, **context: Column
) -> DataFrame:
    """Return one error record per row with a non-null ``error_type``. ID columns missing from ``df`` are null.

    ``context`` holds the placeholder values for the catalog's message templates.
    """
    input_columns = set(df.columns)
    id_columns = {
        name: col(name) if name in input_columns else lit(None).cast(dtype)
        for name, dtype in _ENTITY_ID_TYPES.items()
    }
    fields = [
        struct(lit(name), value.cast("string")) for name, value in context.items()
    ]
    error_context = array(*fields).cast(
        "array<struct<field_name:string,field_value:string>>"
    )
    records = df.select(
        *alias_columns(
            {**id_columns, "error_type": error_type, "error_context": error_context}
        )
    )
    return records.filter(col("error_type").isNotNull())


def series_error_context() -> dict[str, Column]:
    """Return the placeholder values for series-level error messages."""
    return {"measure": col("measure_name")} | {
        name: col(name) for name in ("pod_id", "months", "last_month")
    }


def classify_errors(
    errors: DataFrame, catalog: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``known`` and the catalog's code, severity, component and template to batch or streaming errors.

    Error types missing from the catalog fall back to its ``UnknownError`` entry. ``keys`` identify an error.
    """
    catalog = materialize(catalog)
    fallback = catalog.filter(col("error_type") == Status.UNKNOWN_ERROR).first()
    catalog_columns = {
        name: when(col("known"), col(name)).otherwise(
            fallback[name] if fallback else None
        )
        for name in ("message_template", *CATALOG_DEFAULTS)
    }
    joined = skew_aware_join(
        errors, catalog.withColumn("known", lit(True)), ["error_type"], keys, "left"
    )
    return joined.withColumns(catalog_columns).fillna(
        {"known": False, **CATALOG_DEFAULTS}
    )


def render_error_messages(
    errors: DataFrame, catalog: DataFrame, keys: Sequence[str] = ERROR_KEYS
) -> DataFrame:
    """Classify errors and add a printable ASCII ``message`` rendered from their ``error_context``."""
    message = to_printable_ascii(
        render_template(col("message_template"), col("error_context"))
    )
    return (
        classify_errors(errors, catalog, keys)
        .withColumn("message", message)
        .drop("message_template", "error_context")
    )
