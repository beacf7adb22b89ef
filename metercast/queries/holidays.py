"""Public holiday queries."""

from pyspark.sql import DataFrame, SparkSession

from metercast.operators import holidays
from metercast.queries.inputs import table

# Compute Easter with the anonymous Gregorian algorithm to cross-check the different formula used in Spark.
HOLIDAYS_SQL = """
WITH easter AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
        (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
        make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS sunday
    FROM generate_series(1900, 2200) AS calendar(y)),
fixed AS (
    SELECT (y || '-' || unnest(split('1-1 3-21 4-27 5-1 6-16 8-9 9-24 12-16 12-25 12-26', ' ')))::DATE AS day
    FROM easter)
SELECT day AS holiday_date, arg_min(kind, place) AS kind, date_trunc('month', day)::DATE AS month_start
FROM (SELECT day, 'fixed' AS kind, 1 AS place FROM fixed
      UNION ALL SELECT unnest([sunday - 2, sunday + 1]), 'easter', 2 FROM easter
      UNION ALL SELECT day + 1, 'observed', 3 FROM fixed WHERE isodow(day) = 7
      UNION ALL SELECT holiday_date, 'extra', 4 FROM extra_holidays)
GROUP BY day"""


def holiday_calendar(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2026
) -> DataFrame:
    """Build the public holiday dimension table for a range of years."""
    return holidays.build_holiday_calendar(
        table(spark, data_dir, "extra_holidays"), first_year, last_year
    )


HOLIDAY_CALENDAR_SQL = f"""
SELECT *, (count(*) OVER (PARTITION BY month_start))::INT AS holidays_in_month
FROM ({HOLIDAYS_SQL}) WHERE year(holiday_date) BETWEEN 2020 AND 2026"""


def upcoming_holidays_job(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Return the public holidays in the ``months`` months from each request's start date as a JSON array."""
    requests_df = table(spark, data_dir, "forecast_requests")
    extra_holidays_df = table(spark, data_dir, "extra_holidays")
    upcoming_df = holidays.get_upcoming_holidays_by_request(
        requests_df, extra_holidays_df, months
    )
    return upcoming_df.select(
        "request_id", "as_of", "until_date", "holiday_count", "holidays_json"
    )


UPCOMING_HOLIDAYS_SQL = f"""
SELECT request_id, as_of, until_date, count(*)::INT AS holiday_count,
    to_json(list(holiday_date ORDER BY holiday_date))::VARCHAR AS holidays_json
FROM (SELECT request_id, start_date AS as_of, (start_date + INTERVAL 12 MONTH)::DATE AS until_date
      FROM forecast_requests)
JOIN ({HOLIDAYS_SQL}) ON holiday_date BETWEEN as_of AND until_date
GROUP BY ALL"""
