"""Reshape between wide format (one column per measure) and long format (one row per measure).

Jobs shuffle in wide format, which has an eighth as many rows, and unpivot afterwards.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from metercast.functions.naming import alias_columns
from metercast.names import MEASURES


def select_measures(
    df: DataFrame, keep: Sequence[str], selected: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and the ``selected`` measures, or all measures if none are given."""
    unknown = sorted(set(selected) - set(MEASURES))
    if unknown:
        raise ValueError(f"Unknown measures: {', '.join(unknown)}")
    return df.select(
        *keep, *[measure for measure in MEASURES if measure in selected or not selected]
    )


def cast_measures_to_double(
    df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Cast the measures to double. Run any sums or comparisons that must be exact before this cast."""
    return df.withColumns(
        {measure: col(measure).cast("double") for measure in measures}
    )


def stack_measures(
    df: DataFrame,
    keep: Sequence[str],
    build_columns: Callable[[str], dict[str, Column]],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Unpivot to one row per input row and measure, with ``keep``, ``measure_name`` and the ``build_columns`` output.

    The columns are computed in wide format, so they may use window functions. Unlike ``DataFrame.unpivot``,
    ``stack`` preserves the known partitioning, so grouping the result by series needs no extra shuffle.
    """
    cols_by_measure = {measure: build_columns(measure) for measure in measures}
    col_names = list(cols_by_measure[measures[0]])
    wide_df = df.select(
        *keep,
        *[
            column
            for measure in measures
            for column in alias_columns(cols_by_measure[measure], f"{measure}_")
        ],
    )
    stack_args = ", ".join(
        f"'{measure}', " + ", ".join(f"{measure}_{name}" for name in col_names)
        for measure in measures
    )
    return wide_df.selectExpr(
        *keep,
        f"stack({len(measures)}, {stack_args}) AS (measure_name, {', '.join(col_names)})",
    )


def unpivot_measures(
    df: DataFrame, keep: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the value in ``kwh``. Nulls are kept."""
    return stack_measures(df, keep, lambda measure: {"kwh": col(measure)}, measures)


def pick_measure_value(measure: str, value_col: str) -> Column:
    """Return an aggregate that selects one measure's value, assuming at most one row per measure in each group."""
    return expr(f"max(`{value_col}`) FILTER (WHERE measure_name = '{measure}')")


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Pivot to one row per key and one column per measure. Missing measures are null."""
    return df.groupBy(*keys).agg(
        *[pick_measure_value(measure, value_col).alias(measure) for measure in measures]
    )
