"""Build and reshape series DataFrames, which have one row per series and store its history in arrays.

The schema consists of the keys, ``measure_name``, the parallel arrays ``month_starts`` and ``kwh_values``,
their length ``months``, and ``last_month``. Forecasters also expect ``horizon_start`` and
``horizon_months`` and add the ``forecasts`` array.

The input has one row per pod and month, so array length is bounded by the date range regardless of a pod's
raw row count. Once the series are built, screening, forecasting and scoring need no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from metercast.functions.arrays import generate_array
from metercast.functions.dates import month_start, calendar_months_between
from metercast.functions.naming import alias_columns
from metercast.functions.numbers import null_to_zero, two_decimals
from metercast.functions.scores import array_metrics
from metercast.names import HORIZON_COLUMNS, MEASURES, MONTHS_PER_YEAR, POD_KEYS
from metercast.operators.measures import pivot_measures, stack_measures


def _with_series_stats(series: DataFrame) -> DataFrame:
    return series.withColumns(
        {"months": size("month_starts"), "last_month": array_max("month_starts")}
    )


def _collect_pod_readings(
    monthly: DataFrame, keys: Sequence[str], measure_exprs: dict[str, Column]
) -> DataFrame:
    """Aggregate to one row per pod, with a ``readings`` array sorted by month."""
    reading = struct(
        "month_start",
        *alias_columns(
            {measure: expr.cast("double") for measure, expr in measure_exprs.items()}
        ),
    )
    return monthly.groupBy(*keys).agg(
        sort_array(collect_list(reading)).alias("readings")
    )


def _stack_pod_series(
    pods: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return stack_measures(
        _with_series_stats(
            pods.withColumn("month_starts", col("readings.month_start"))
        ),
        [*keys, "month_starts", "months", "last_month"],
        lambda measure: {"kwh_values": col(f"readings.{measure}")},
        measures,
    )


def observed_series(
    monthly: DataFrame,
    keys: Sequence[str] = POD_KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build series from the months present in the input, preserving null values."""
    return _stack_pod_series(
        _collect_pod_readings(
            monthly, keys, {measure: col(measure) for measure in measures}
        ),
        keys,
        measures,
    )


def valued_series(
    monthly: DataFrame,
    keys: Sequence[str] = POD_KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build series from the months with non-null values, dropping all-null series."""
    values = col("kwh_values")
    compacted_arrays = {
        "month_starts": F.filter(
            "month_starts", lambda _, position: values[position].isNotNull()
        ),
        "kwh_values": array_compact(values),
    }
    series = observed_series(monthly, keys, measures).filter(
        array_max(values).isNotNull()
    )
    return _with_series_stats(series.withColumns(compacted_arrays))


def dense_series(
    monthly: DataFrame,
    keys: Sequence[str] = POD_KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build contiguous series from each pod's first month to its last, filling missing months and nulls with 0."""
    readings = col("readings")
    zeros = alias_columns(dict.fromkeys(measures, lit(0.0)))

    def fill_gap_after(reading: Column, position: Column) -> Column:
        month = reading.month_start
        gap_size = null_to_zero(
            calendar_months_between(month, get(readings, position + 1).month_start) - 1
        )
        padding = generate_array(
            gap_size,
            lambda offset: struct(
                add_months(month, offset + 1).alias("month_start"), *zeros
            ),
        )
        return concat(F.array(reading), padding)

    has_gaps = calendar_months_between(
        readings[0].month_start, element_at(readings, -1).month_start
    ) >= size(readings)
    filled_readings = when(
        has_gaps, flatten(transform(readings, fill_gap_after))
    ).otherwise(readings)
    pods = _collect_pod_readings(
        monthly, keys, {measure: null_to_zero(measure) for measure in measures}
    )
    return _stack_pod_series(
        pods.withColumn("readings", filled_readings), keys, measures
    )


def latest_month(lines: DataFrame) -> Column:
    """Return the first day of the latest reporting month as a scalar subquery."""
    return lines.select(month_start(F.max("reporting_month"))).scalar()


def with_horizon_after(
    df: DataFrame, lines: DataFrame, horizon_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Add the same horizon to every row, covering the ``horizon_months`` after the latest month in ``lines``."""
    return df.withColumns(
        {
            "horizon_start": add_months(latest_month(lines), 1),
            "horizon_months": lit(horizon_months),
        }
    )


def recent_month_values(values_col: str, num_months: Column) -> Column:
    """Return values for the ``num_months`` calendar months before the horizon, latest first; null if missing."""

    def get_value_at(months_back: Column) -> Column:
        position = array_position(
            "month_starts", add_months("horizon_start", -1 - months_back)
        )
        return get(values_col, position.cast("int") - 1)

    return generate_array(num_months, get_value_at)


def with_scores(series: DataFrame, actuals: Column, predictions: Column) -> DataFrame:
    """Add ``mae``, ``rmse`` and ``r2``, computed from parallel arrays of actuals and predictions."""
    return (
        series.withColumn("_actuals", actuals)
        .withColumn(
            "_errors",
            zip_with(
                "_actuals", predictions, lambda actual, predicted: actual - predicted
            ),
        )
        .withColumns(array_metrics(col("_actuals"), col("_errors")))
        .drop("_actuals", "_errors")
    )


def forecasts_or_zeros(condition: Column, forecasts: Column) -> Column:
    """Return ``forecasts`` where ``condition`` is true, otherwise 0 for every horizon month."""
    return when(condition, forecasts).otherwise(
        array_repeat(lit(0.0), col("horizon_months"))
    )


def explode_history(series: DataFrame, **extra_arrays: str) -> DataFrame:
    """Explode to one row per series and month, adding a 0-based ``position``, ``month_start`` and ``kwh``.

    ``extra_arrays`` maps additional output columns to their source array columns.
    """
    arrays = {"month_start": "month_starts", "kwh": "kwh_values", **extra_arrays}
    exploded = series.select(
        "*", posexplode(arrays_zip(*arrays.values())).alias("position", "entry")
    )
    return exploded.withColumns(
        {name: col("entry")[array] for name, array in arrays.items()}
    ).drop("entry", *arrays.values())


def explode_forecasts(series: DataFrame, **extra_arrays: str) -> DataFrame:
    """Explode to one row per series and horizon month, adding ``month_start`` and ``forecast``.

    ``extra_arrays`` maps additional output columns to their source array columns.
    """
    arrays = {"forecast": "forecasts", **extra_arrays}
    exploded = series.select(
        "*", posexplode(arrays_zip(*arrays.values())).alias("position", "entry")
    )
    return exploded.select(
        *[name for name in series.columns if name not in arrays.values()],
        add_months("horizon_start", "position").alias("month_start"),
        *alias_columns({name: col("entry")[array] for name, array in arrays.items()}),
    )


def pivot_forecasts(series: DataFrame, keys: Sequence[str] = POD_KEYS) -> DataFrame:
    """Pivot forecasts to one row per pod and horizon month and one column per measure, rounded to two decimals."""
    rounded = series.withColumn("forecasts", transform("forecasts", two_decimals))
    pods = pivot_measures(
        rounded.withColumn("horizon_months", size("forecasts")),
        [*keys, *HORIZON_COLUMNS],
        "forecasts",
    )
    return pods.withColumn(
        "step", explode(sequence(lit(0), col("horizon_months") - 1))
    ).selectExpr(
        *keys,
        "add_months(horizon_start, step) AS month_start",
        *[f"{m}[step] AS {m}" for m in MEASURES],
    )
