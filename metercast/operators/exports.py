"""Parse raw text exports into typed readings and upsert them into the monthly history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, trim, when

from metercast.functions.dates import month_start
from metercast.functions.naming import alias_columns
from metercast.functions.numbers import sum_columns
from metercast.functions.text import to_date, to_number, trim_to_null
from metercast.names import MEASURES, POD_KEYS, POD_MONTH_KEYS

ACCEPTED = "accepted"
MAX_READING = 1e12

_ID_COLUMNS = (*POD_KEYS, "tariff_id")


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each exported row into typed columns and add an ``outcome``: accepted, bad_month or missing_id.

    IDs remain strings. A measure that is not a plain number becomes null and is counted in ``bad_values``.
    The ``raw`` struct preserves the row's original text.
    """
    parsed = exports.select(
        col("unnamed_0").alias("export_row"),
        month_start(to_date(trim_to_null(col("reporting_month")))).alias("month_start"),
        *alias_columns({name: trim_to_null(col(name)) for name in _ID_COLUMNS}),
        *alias_columns(
            {measure: to_number(trim(measure), MAX_READING) for measure in MEASURES}
        ),
        struct("reporting_month", *_ID_COLUMNS, *MEASURES).alias("raw"),
    )
    invalid_flags = [
        (trim_to_null(col("raw")[measure]).isNotNull() & col(measure).isNull()).cast(
            "int"
        )
        for measure in MEASURES
    ]
    outcome = (
        when(col("month_start").isNull(), "bad_month")
        .when(col("customer_id").isNull() | col("pod_id").isNull(), "missing_id")
        .otherwise(ACCEPTED)
    )
    return parsed.withColumns(
        {"bad_values": sum_columns(invalid_flags), "outcome": outcome}
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed.filter(col("outcome") == ACCEPTED).drop("raw", "outcome")


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw text and the rejection reason."""
    return parsed.filter(col("outcome") != ACCEPTED).select(
        "export_row", "raw.*", "outcome"
    )


def apply_corrections(monthly: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the rows to upsert: each corrected pod month with its new values and a ``merge_action``.

    Only the latest correction for each pod month is applied. Its non-null measures overwrite the stored values.
    """
    latest_corrections = corrections.groupBy(*POD_MONTH_KEYS).agg(
        *alias_columns({m: max_by(m, "export_row") for m in MEASURES}, "new_")
    )
    return latest_corrections.join(
        monthly.withColumn("is_stored", lit(True)), list(POD_MONTH_KEYS), "left"
    ).select(
        *POD_MONTH_KEYS,
        *alias_columns(
            {measure: coalesce(f"new_{measure}", measure) for measure in MEASURES}
        ),
        when(col("is_stored"), "updated").otherwise("inserted").alias("merge_action"),
    )
