"""Date rules for South Africa's recurring public holidays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_add,
    dayofweek,
    floor,
    lit,
    make_date,
    next_day,
    transform,
)

# Fixed-date public holidays, as (month, day).
FIXED_HOLIDAYS = (
    (1, 1),
    (3, 21),
    (4, 27),
    (5, 1),
    (6, 16),
    (8, 9),
    (9, 24),
    (12, 16),
    (12, 25),
    (12, 26),
)
# Good Friday and Easter Monday, as day offsets from Easter Sunday.
EASTER_OFFSETS = (-2, 1)


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter, the first Sunday after the Paschal full moon (Lichtenberg, 1997)."""
    century = floor(year / 100)
    lunar_cycle = year % 19
    moon_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    moon_age = (19 * lunar_cycle + moon_shift) % 30
    days_after_equinox = moon_age - floor((moon_age + floor(lunar_cycle / 11)) / 29)
    full_moon = date_add(
        make_date(year, lit(3), lit(21)), days_after_equinox.cast("int")
    )
    return next_day(full_moon, "Sunday")


def fixed_holidays(year: Column) -> Column:
    """Return an array of the year's fixed-date holidays."""
    return array(
        *[make_date(year, lit(month), lit(day)) for month, day in FIXED_HOLIDAYS]
    )


def easter_holidays(year: Column) -> Column:
    """Return an array of the year's Easter-based holidays."""
    easter = easter_sunday(year)
    return array(*[date_add(easter, offset) for offset in EASTER_OFFSETS])


def observed_mondays(holidays: Column) -> Column:
    """Return the observed Monday for each holiday that falls on a Sunday."""
    return transform(
        F.filter(holidays, lambda day: dayofweek(day) == 1),
        lambda day: date_add(day, 1),
    )
