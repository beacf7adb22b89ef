"""Recursive forecasting with one lag model pooled across all pods: each prediction becomes a lag for later months."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit

from metercast.functions.dates import month_index
from metercast.functions.numbers import null_to_zero
from metercast.names import MONTHS_PER_YEAR
from metercast.operators.batches import apply_batch_udf
from metercast.operators.features import SHORT_LAGS
from metercast.operators.grid_forests import GridForests
from metercast.operators.screening import gap_months

_SERIES_PER_BATCH = 10_000


def forecast_recursively(series_df: DataFrame, forest: GridForests) -> DataFrame:
    """Forecast the series with no gap before their horizon, using a forest fitted to the filled lag table.

    Adds ``forecasts``, floored at 0, and a ``lag_K_values`` array per lag with the input used for each
    month. Pods are independent, so the whole horizon is computed in one narrow transformation.
    """
    grid, max_lag = forest.grid, max(SHORT_LAGS)

    def forecast_batch(batch: pd.DataFrame) -> dict[str, np.ndarray]:
        values = np.stack(batch["known"])
        for step in range(batch["steps"].iloc[0]):
            year, month = np.divmod(
                batch["first_month"].to_numpy() + step, MONTHS_PER_YEAR
            )
            features = {"month_no": month + 1, "year_no": year} | {
                f"lag_{lag}": values[:, -lag] for lag in SHORT_LAGS
            }
            cells = sum(grid.encode(name, features[name]) for name in grid.features)
            predictions = (
                forest.values(cells) if forest.tree_numbers else np.zeros(len(cells))
            )
            values = np.column_stack([values, np.maximum(predictions, 0)])
        return {"path": values}

    horizon = col("horizon_months")
    recent_history = array(
        *[
            null_to_zero(get("kwh_values", col("months") - lag))
            for lag in range(max_lag, 0, -1)
        ]
    )
    forecast_col = apply_batch_udf(
        forecast_batch,
        "path array<double>",
        {
            "known": recent_history,
            "first_month": month_index("horizon_start"),
            "steps": horizon,
        },
        where=lit(True),
        alike=horizon,
        batch_share=lit(1 / _SERIES_PER_BATCH),
    )
    slice_starts = {"forecasts": max_lag + 1} | {
        f"lag_{lag}_values": max_lag + 1 - lag for lag in SHORT_LAGS
    }
    return (
        series_df.where(gap_months() == 0)
        .withColumn("extended", forecast_col)
        .withColumns(
            {
                name: F.slice("extended.path", start, horizon)
                for name, start in slice_starts.items()
            }
        )
        .drop("extended")
    )
