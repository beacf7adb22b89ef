"""Ingestion jobs for exported readings and raw error events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.functions.text import to_printable_ascii
from metercast.names import POD_MONTH_KEYS
from metercast.operators.diagnostics import render_error_messages
from metercast.operators.exports import (
    get_accepted_rows,
    apply_corrections,
    parse_exports,
    get_rejected_rows,
)
from metercast.session import materialize
from metercast.sources.keyed_table import KeyedTable
from metercast.sources.schemas import POD_IDS, TABLES, measure_schema
from metercast.sources.stores import Store


def ingest_exports(exports: DataFrame, sink: Store) -> DataFrame:
    """Append valid rows to ``accepted_readings`` and the rest to ``quarantined_readings``; return all parsed rows."""
    parsed = materialize(parse_exports(exports))
    sink.append("accepted_readings", get_accepted_rows(parsed))
    sink.append("quarantined_readings", get_rejected_rows(parsed))
    return parsed.drop("raw")


def get_monthly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table, which stores one reading per pod and month."""
    return KeyedTable(
        spark,
        str(path),
        {**POD_IDS, "month_start": "date", **measure_schema("double")},
        POD_MONTH_KEYS,
    )


def merge_corrections(table: KeyedTable, exports: DataFrame, sink: Store) -> DataFrame:
    """Upsert exported corrections into the monthly table and return it with each row's ``merge_action``.

    Only the corrected pod months are written. Invalid rows are appended to ``quarantined_readings``.
    """
    parsed = materialize(parse_exports(exports))
    sink.append("quarantined_readings", get_rejected_rows(parsed))
    corrected = materialize(apply_corrections(table.read(), get_accepted_rows(parsed)))
    table.replace(corrected)
    actions = corrected.select(*POD_MONTH_KEYS, "merge_action")
    return (
        table.read()
        .join(actions, list(POD_MONTH_KEYS), "left")
        .fillna({"merge_action": "kept"})
    )


def log_error_events(source: Store, sink: Store, enabled: bool = True) -> DataFrame:
    """Deduplicate error events, render their catalog messages and, if ``enabled``, append them to ``error_log``."""
    events = source.read("error_events").drop("raised_at").distinct()
    enriched = render_error_messages(events, source.read("error_catalog"), ["error_id"])
    cleaned = enriched.withColumn("traceback", to_printable_ascii(col("traceback")))
    log = materialize(cleaned.select(*TABLES["error_log"]))
    if enabled:
        sink.append("error_log", log)
    return log
