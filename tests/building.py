"""Helpers for building small input tables. All IDs and readings are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from metercast.sources.schemas import TABLES, to_ddl
from metercast.sources.stores import ParquetStore

HORIZON_START = date(2026, 1, 1)


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``HORIZON_START``."""
    years, month_of_year = divmod(offset, 12)
    return date(HORIZON_START.year + years, month_of_year + 1, 1)


def kwh(value: float | None) -> Decimal | None:
    """Convert a reading to a decimal with two places, matching the table schemas."""
    return None if value is None else Decimal(f"{value:.2f}")


def seasonal_values(months: int, seed: int = 0, noise_std: float = 2.0) -> np.ndarray:
    """Generate a noisy series with an upward trend and yearly seasonality of amplitude 20."""
    time = np.arange(months)
    noise = np.random.default_rng(seed).normal(0, noise_std, months)
    return (100 + time / 2 + 20 * np.sin(np.pi * time / 6) + noise).round(2)


def make_readings(
    pod_id: str, values: Sequence, last: int = -1, measure: str = "peak_kwh", **columns
) -> list[dict]:
    """Build one monthly reading per value, ending at ``month(last)``. Use ``...`` to skip a month."""
    defaults = {"customer_id": "c", "pod_id": pod_id, "loaded_at": datetime(2026, 1, 5)}
    return [
        defaults | columns | {"reporting_month": month(offset), measure: kwh(value)}
        for offset, value in enumerate(values, last + 1 - len(values))
        if value is not ...
    ]


def numbered(
    rows: Iterable[dict], column: str = "row_seq", first: int = 1
) -> list[dict]:
    """Return the rows with a sequence number in ``column``, starting at ``first``."""
    return [row | {column: row_number} for row_number, row in enumerate(rows, first)]


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with nulls."""
    values = [tuple(row.get(column) for column in TABLES[name]) for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(values, 2), to_ddl(TABLES[name])
    )


def store(spark: SparkSession, folder: Path, **tables: Iterable[dict]) -> ParquetStore:
    """Create a Parquet store in ``folder`` populated with the given input tables."""
    parquet_store = ParquetStore(spark, folder)
    for name, rows in tables.items():
        parquet_store.append(name, table(spark, name, rows))
    return parquet_store
