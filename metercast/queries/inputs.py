"""Shared loaders that read query inputs from a directory of Parquet tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.names import HORIZON_COLUMNS, POD_KEYS
from metercast.operators.readings import monthly_values
from metercast.operators.requests import with_horizon, with_method
from metercast.operators.series import with_horizon_after
from metercast.operators.skew import repartition_for_compute
from metercast.sources.stores import ParquetStore


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return ParquetStore(spark, data_dir).read(name)


def load_monthly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the billing lines summed by pod and month, as floats."""
    return monthly_values(table(spark, data_dir, "actual_data"))


def load_billed_series(
    spark: SparkSession, data_dir: str, builder: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build series from the billing lines using ``builder``, with the following year as the forecast horizon."""
    billing_df = table(spark, data_dir, "actual_data")
    return with_horizon_after(
        builder(repartition_for_compute(monthly_values(billing_df), POD_KEYS)),
        billing_df,
    )


def load_request_series(
    spark: SparkSession,
    data_dir: str,
    builder: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Use ``builder`` to build screened series from the history of each request that has a forecast horizon."""
    requests_df = with_horizon(table(spark, data_dir, "forecast_requests")).select(
        "request_id", *HORIZON_COLUMNS
    )
    return builder(table(spark, data_dir, "predictive_input"), requests_df)


def load_requests(spark: SparkSession, data_dir: str, *methods: str) -> DataFrame:
    """Load the requests for the given methods, or for all registered methods if none are given."""
    requests_df = with_method(
        table(spark, data_dir, "forecast_requests"),
        table(spark, data_dir, "forecast_methods"),
    )
    return requests_df.filter(col("method").isin(*methods)) if methods else requests_df
