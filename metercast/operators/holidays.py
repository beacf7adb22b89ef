"""The public holiday dimension, built from yearly rules and a table of one-off dates such as elections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    make_date,
    posexplode,
    sequence,
    size,
    sort_array,
    to_json,
    year,
)

from metercast.functions.arrays import generate_array
from metercast.functions.dates import calendar_terms, month_start
from metercast.functions.holidays import (
    easter_holidays,
    fixed_holidays,
    observed_mondays,
)
from metercast.functions.naming import alias_columns
from metercast.names import MONTHS_PER_YEAR
from metercast.operators.skew import skew_aware_join

# In priority order: a date that matches several kinds is assigned the first.
HOLIDAY_KINDS = ("fixed", "easter", "observed", "extra")


def _explode_years(start_date: Column | str, end_date: Column | str) -> Column:
    return explode(sequence(year(start_date), year(end_date))).alias("year")


def get_holidays_for_years(
    years_df: DataFrame, extra_holidays_df: DataFrame
) -> DataFrame:
    """Return one row per ``holiday_date``, with its ``kind``, for the given ``year`` values."""
    fixed_dates = fixed_holidays(col("year"))
    dates_by_kind = array(
        fixed_dates, easter_holidays(col("year")), observed_mondays(fixed_dates)
    )
    recurring_df = years_df.select(
        posexplode(dates_by_kind).alias("rank", "dates")
    ).select(explode("dates").alias("holiday_date"), "rank")
    extra_df = extra_holidays_df.join(
        years_df, year("holiday_date") == col("year"), "left_semi"
    ).select("holiday_date", lit(HOLIDAY_KINDS.index("extra")).alias("rank"))
    return (
        recurring_df.unionByName(extra_df)
        .groupBy("holiday_date")
        .agg(lit(list(HOLIDAY_KINDS))[F.min("rank")].alias("kind"))
    )


def _collect_holidays_by_year(
    years_df: DataFrame, extra_holidays_df: DataFrame
) -> DataFrame:
    """Collect each year's holidays into a ``dates`` array, which has at most 366 elements."""
    holidays_df = get_holidays_for_years(years_df, extra_holidays_df)
    return holidays_df.groupBy(year("holiday_date").alias("year")).agg(
        collect_list("holiday_date").alias("dates")
    )


def build_holiday_calendar(
    extra_holidays_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the holidays in an inclusive year range, each with its month and that month's holiday count."""
    years_df = extra_holidays_df.sparkSession.range(
        first_year, last_year + 1, numPartitions=1
    )
    return (
        get_holidays_for_years(
            years_df.select(col("id").cast("int").alias("year")), extra_holidays_df
        )
        .withColumn("month_start", month_start("holiday_date"))
        .withColumn(
            "holidays_in_month",
            count("*").over(Window.partitionBy("month_start")).cast("int"),
        )
    )


def build_monthly_calendar(
    lines_df: DataFrame, extra_holidays_df: DataFrame, months_ahead: int = 0
) -> DataFrame:
    """Build monthly calendar terms and ``holidays`` counts for every year spanned by ``lines_df`` plus ``months_ahead``."""
    date_range_df = lines_df.agg(
        F.min("reporting_month").alias("first_day"),
        F.max("reporting_month").alias("last_day"),
    )
    years_df = date_range_df.select(
        _explode_years("first_day", add_months("last_day", months_ahead))
    )
    month_starts = generate_array(
        lit(MONTHS_PER_YEAR), lambda month: make_date("year", month + 1, lit(1))
    )
    months_df = _collect_holidays_by_year(years_df, extra_holidays_df).withColumn(
        "month_start", explode(month_starts)
    )
    holiday_count = size(
        F.filter("dates", lambda day: month_start(day) == col("month_start"))
    )
    return months_df.select(
        "month_start",
        *alias_columns(calendar_terms("month_start")),
        holiday_count.alias("holidays")
    )


def get_upcoming_holidays(
    dates_df: DataFrame, extra_holidays_df: DataFrame, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Return the count and JSON list of holidays from each distinct ``as_of`` date through ``months`` later."""
    ranges_df = (
        dates_df.select("as_of")
        .dropna()
        .distinct()
        .withColumn("until_date", add_months("as_of", months))
    )
    range_years_df = ranges_df.select("*", _explode_years("as_of", "until_date"))
    yearly_holidays_df = _collect_holidays_by_year(
        range_years_df.select("year").distinct(), extra_holidays_df
    )
    dates_in_range = F.filter(
        "dates", lambda day: day.between(col("as_of"), col("until_date"))
    )
    sorted_dates = sort_array(flatten(collect_list(dates_in_range)))
    return (
        range_years_df.join(yearly_holidays_df, "year")
        .groupBy("as_of", "until_date")
        .agg(
            size(sorted_dates).alias("holiday_count"),
            to_json(sorted_dates).alias("holidays_json"),
        )
    )


def get_upcoming_holidays_by_request(
    requests_df: DataFrame, extra_holidays_df: DataFrame, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Return the upcoming holidays from each request's start date, computed once per distinct date."""
    start_dates_df = requests_df.select("request_id", col("start_date").alias("as_of"))
    return skew_aware_join(
        start_dates_df,
        get_upcoming_holidays(start_dates_df, extra_holidays_df, months),
        ["as_of"],
        ["request_id"],
    )
