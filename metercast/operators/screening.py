"""Check which series and measures are eligible for model fitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    count,
    explode,
    size,
    transform,
    when,
)

from metercast.functions.arrays import is_constant
from metercast.functions.dates import calendar_months_between
from metercast.functions.naming import alias_columns
from metercast.functions.numbers import all_of, null_to_zero
from metercast.functions.windows import extend_with_yearly_lags
from metercast.names import MEASURES, REQUEST_POD_KEYS, Status
from metercast.operators.measures import stack_measures
from metercast.operators.readings import (
    collapse_months,
    keep_max_readings,
    with_month_start,
)
from metercast.operators.requests import get_history_before_horizon
from metercast.operators.series import dense_series, observed_series
from metercast.operators.skew import (
    skew_aware_join,
    with_distributed_row_number,
    repartition_for_compute,
)
from metercast.session import materialize

MIN_MONTHS = 12
STRICT_MIN_MONTHS = 30
# Base lags and rolling window sizes for pooled models, used regardless of horizon.
POOLED_LAGS = (1, 2, 3, 6)
POOLED_WINDOWS = (3, 12)


def gap_months() -> Column:
    """Return the number of months between the end of a series and the start of its horizon."""
    return calendar_months_between("last_month", "horizon_start") - 1


def series_status(
    is_constant_series: Column, min_months: int = MIN_MONTHS, bridge_gaps: bool = False
) -> Column:
    """Return the status of the first failed check: non-constant, minimum length, then no gap before the horizon."""
    return (
        when(is_constant_series, Status.CONSTANT)
        .when(col("months") < min_months, Status.TOO_SHORT)
        .when(gap_months() > 0, Status.BRIDGED if bridge_gaps else Status.STALE)
        .otherwise(Status.OK)
    )


def is_accepted() -> Column:
    """Return whether a series passed screening and should be forecast."""
    return col("status").isin(Status.OK, Status.BRIDGED)


def screen_series(
    series: DataFrame, min_months: int = MIN_MONTHS, bridge_gaps: bool = False
) -> DataFrame:
    """Add ``status``. With ``bridge_gaps``, a series with a gap before its horizon is accepted as ``bridged``."""
    return series.withColumn(
        "status", series_status(is_constant(col("kwh_values")), min_months, bridge_gaps)
    )


def reject_negative_series(series: DataFrame) -> DataFrame:
    """Mark accepted series as failed if they contain negative values, which cannot be log-transformed."""
    should_reject = is_accepted() & (array_min("kwh_values") < 0)
    return series.withColumn(
        "status", when(should_reject, Status.FIT_FAILED).otherwise(col("status"))
    )


def screen_series_strict(
    series: DataFrame, min_months: int = STRICT_MIN_MONTHS
) -> DataFrame:
    """Add ``distinct_values``, a ``reason`` (constant, too_short or valid) and ``is_valid``."""
    reason = when(col("distinct_values") <= 1, "constant").when(
        col("months") < min_months, "too_short"
    )
    return (
        series.withColumn(
            "distinct_values", size(array_distinct(array_compact("kwh_values")))
        )
        .withColumn("reason", reason.otherwise("valid"))
        .withColumn("is_valid", col("reason") == "valid")
    )


def _series_keys(requests: DataFrame) -> list[str]:
    """Return the series grouping keys, including all request columns to avoid joining them back later."""
    return [
        *REQUEST_POD_KEYS,
        *[name for name in requests.columns if name != "request_id"],
    ]


def dense_request_series(
    history: DataFrame, requests: DataFrame, bridge_gaps: bool = False
) -> DataFrame:
    """Build screened series for ARIMA-family models from each month's first reading, filling gaps with 0.

    ``requests`` provides the horizon and any other columns to pass through to the series.
    """
    keys = _series_keys(requests)
    monthly = collapse_months(get_history_before_horizon(history, requests), keys)
    return screen_series(
        dense_series(repartition_for_compute(monthly, REQUEST_POD_KEYS), keys),
        bridge_gaps=bridge_gaps,
    )


def observed_request_series(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Build screened series for tree models from each month's largest reading, without filling gaps.

    ``requests`` provides the horizon and any other columns to pass through to the series.
    """
    keys = _series_keys(requests)
    monthly = keep_max_readings(get_history_before_horizon(history, requests), keys)
    return screen_series(
        observed_series(repartition_for_compute(monthly, REQUEST_POD_KEYS), keys)
    )


def build_pooled_specs(
    history: DataFrame, requests: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute each request's measure totals and the lags and windows required for its horizon."""
    totals = history.groupBy("request_id").agg(
        F.min("reporting_month").alias("first_day"),
        F.max("reporting_month").alias("last_day"),
        *alias_columns(
            {measure: null_to_zero(F.sum(measure)) for measure in measures}, "total_"
        ),
    )
    months_ahead = calendar_months_between("last_day", "end_date")
    return (
        totals.join(requests.select("request_id", "end_date").dropna(), "request_id")
        .withColumn("lags", extend_with_yearly_lags(POOLED_LAGS, months_ahead))
        .withColumn("windows", extend_with_yearly_lags(POOLED_WINDOWS, months_ahead))
        .withColumn("min_history", array_max("windows") + 1)
    )


def _filter_complete_lag_rows(
    history: DataFrame, specs: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Keep rows where every lag of every active measure is non-null, or all rows if no measure is active.

    Duplicate readings are included, so a pod's row count is unbounded and ``lag`` would send all its rows to one task.
    Instead, the rows are numbered and an anti join removes those whose lags refer to an incomplete row.
    """
    numbered = with_distributed_row_number(
        with_month_start(history),
        REQUEST_POD_KEYS,
        ["month_start", "row_seq"],
        "position",
    )
    requirements = specs.select(
        "request_id",
        "lags",
        *alias_columns({m: col(f"total_{m}") != 0 for m in measures}, "needs_"),
    )
    joined = skew_aware_join(numbered, requirements, ["request_id"], ["row_seq"])
    is_complete = all_of(
        col(measure).isNotNull() | ~col(f"needs_{measure}") for measure in measures
    )
    dependent_position = explode(transform("lags", lambda lag: col("position") + lag))
    excluded_positions = joined.filter(~is_complete).select(
        *REQUEST_POD_KEYS, dependent_position.alias("position")
    )
    has_enough_history = (col("position") > array_max("lags")) | all_of(
        ~col(f"needs_{measure}") for measure in measures
    )
    return joined.filter(has_enough_history).join(
        excluded_positions, [*REQUEST_POD_KEYS, "position"], "left_anti"
    )


def screen_pooled_measures(
    history: DataFrame, requests: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Classify each request's measures as zero, insufficient or eligible for training a pooled model across pods."""
    specs = materialize(build_pooled_specs(history, requests, measures))
    return classify_pooled_measures(
        specs,
        _filter_complete_lag_rows(history.drop("tariff_id"), specs, measures),
        measures,
    )


def classify_pooled_measures(
    specs: DataFrame, complete_rows: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the :func:`screen_pooled_measures` result from ``complete_rows``, the rows with no missing lags."""
    request_stats = complete_rows.groupBy("request_id").agg(
        count("*").alias("feature_rows"),
        *alias_columns({m: F.min(m) < F.max(m) for m in measures}, "varies_"),
    )

    def classify_measure(measure: str) -> dict[str, Column]:
        total = col(f"total_{measure}")
        is_trainable = (col("feature_rows") >= col("min_history")) & col(
            f"varies_{measure}"
        )
        status = (
            when(total == 0, Status.ZERO)
            .when(is_trainable, Status.OK)
            .otherwise(Status.TOO_THIN)
        )
        return {"total_kwh": total, "status": status}

    specs_with_stats = specs.join(request_stats, "request_id", "left").fillna(
        {"feature_rows": 0}
    )
    passthrough_cols = ["request_id", "lags", "windows", "min_history", "feature_rows"]
    return stack_measures(
        specs_with_stats, passthrough_cols, classify_measure, measures
    )
