"""Month arithmetic and calendar features."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    element_at,
    expr,
    floor,
    greatest,
    last_day,
    lit,
    trunc,
    year,
)

from metercast.names import MONTHS_PER_YEAR

CALENDAR_FEATURES = ("month_sin", "month_cos", "is_feb")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, where ``index % 12`` is 0 for January."""
    return year(date_col) * MONTHS_PER_YEAR + F.month(date_col) - 1


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return month_index(end) - month_index(start)


def forecast_horizon(start: Column | str, end: Column | str) -> dict[str, Column]:
    """Return the first month start and the number of month starts from ``start`` to ``end``, inclusive.

    A mid-month start rounds up to the next month. A null date or a reversed range gives 0 months.
    """
    first_month = date_add(last_day(date_sub(start, 1)), 1)
    return {
        "horizon_start": first_month,
        "horizon_months": greatest(
            calendar_months_between(first_month, end) + 1, lit(0)
        ),
    }


def month_year_features(date_col: Column | str) -> dict[str, Column]:
    """Return the month (1 to 12) and year as feature columns."""
    return {"month_no": F.month(date_col), "year_no": year(date_col)}


def _cyclical_month_encoding(
    trig_fn: Callable[[float], float], date_col: Column | str
) -> Column:
    """Encode the month with a lookup table, rounded to 12 decimals so mathematically equal values compare equal."""
    values = [
        round(trig_fn(2 * math.pi * month / MONTHS_PER_YEAR), 12) + 0.0
        for month in range(1, MONTHS_PER_YEAR + 1)
    ]
    return element_at(
        expr(f"array({', '.join(f'{value}D' for value in values)})"), F.month(date_col)
    )


def calendar_terms(date_col: Column | str) -> dict[str, Column]:
    """Build ``CALENDAR_FEATURES``: the sine and cosine encoding of the month, and a flag for February (a short month)."""
    is_february = (F.month(date_col) == 2).cast("int")
    return dict(
        zip(
            CALENDAR_FEATURES,
            (
                _cyclical_month_encoding(math.sin, date_col),
                _cyclical_month_encoding(math.cos, date_col),
                is_february,
            ),
        )
    )


def time_index(date_col: Column | str, origin: Column) -> Column:
    """Return the number of complete 30-day periods since ``origin``, as a trend feature."""
    return floor(datediff(date_col, origin) / 30).cast("int")
