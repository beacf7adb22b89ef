"""Chronological splits: a model is always tested on months later than those it was trained on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, struct, when

from metercast.functions.dates import calendar_months_between
from metercast.names import POD_KEYS
from metercast.operators.series import explode_history
from metercast.operators.skew import with_distributed_row_number

TEST_MONTHS = 3
TEST_RATIO = 0.2
VALIDATION_RATIO = 0.25


def _split_size(rows: Column, ratio: float) -> Column:
    return floor(rows * ratio)


def _clamped_split_size(rows: Column, ratio: float) -> Column:
    """Return the split size clamped to ``[1, rows - 1]``, or 0 if there is only one row."""
    return least(greatest(_split_size(rows, ratio), lit(1)), rows - 1)


def _split_label(train_rows: Column, rows_before_test: Column) -> Column:
    position = col("position")
    return (
        when(position < train_rows, "train")
        .when(position < rows_before_test, "validation")
        .otherwise("test")
    )


def is_held_out(
    month: Column, last_month: Column, test_months: int = TEST_MONTHS
) -> Column:
    """Return true for the last ``test_months`` calendar months, regardless of gaps in the data."""
    return calendar_months_between(month, last_month) < test_months


def split_last_months(series: DataFrame, test_months: int = TEST_MONTHS) -> DataFrame:
    """Return one row per series and month, with ``split`` set to ``test`` for the last ``test_months`` calendar months."""
    held_out = is_held_out(col("month_start"), col("last_month"), test_months)
    return explode_history(series).withColumn(
        "split", when(held_out, "test").otherwise("train")
    )


def split_train_test(series: DataFrame, test_ratio: float = TEST_RATIO) -> DataFrame:
    """Return one row per series and month, with two ratio-based train/test labels.

    ``tail_split`` rounds the test size down, keeping at least one row in each set where possible.
    ``head_split`` rounds the training size down and assigns the remainder to the test set.
    """
    row_count = col("months")
    tail_cutoff = row_count - _clamped_split_size(row_count, test_ratio)
    head_cutoff = _split_size(row_count, 1 - test_ratio)
    labels = {
        "tail_split": _split_label(tail_cutoff, tail_cutoff),
        "head_split": _split_label(head_cutoff, head_cutoff),
    }
    return explode_history(series).withColumns(labels)


def split_three_way(
    series: DataFrame,
    test_ratio: float = TEST_RATIO,
    validation_ratio: float = VALIDATION_RATIO,
) -> DataFrame:
    """Return one row per series and month, splitting off the test set first, then validation from the remainder.

    ``split`` gives each set at least one row, provided one is left for training. ``floor_split`` allows empty sets.
    """
    labels = {}
    for name, size_fn in (("split", _clamped_split_size), ("floor_split", _split_size)):
        rows_before_test = col("months") - size_fn(col("months"), test_ratio)
        labels[name] = _split_label(
            rows_before_test - size_fn(rows_before_test, validation_ratio),
            rows_before_test,
        )
    return explode_history(series).withColumns(labels)


def split_pooled(
    rows: DataFrame, keys: Sequence[str] = POD_KEYS, test_ratio: float = TEST_RATIO
) -> DataFrame:
    """Add a ``split`` column that marks the last ``test_ratio`` of rows, ordered by month and keys, as ``test``.

    Monthly row counts locate the month containing the exact cutoff, and only that month's keys are ranked. This
    avoids sorting or shuffling the full table. ``rows`` is scanned several times, so materialize it first.
    """
    # Unpartitioned windows are safe here: there is only one row per calendar month.
    total_rows = F.sum("count").over(Window.partitionBy())
    rows_before = F.sum("count").over(Window.orderBy("month_start")) - col("count")
    first_test_row = (
        total_rows - greatest(_split_size(total_rows, test_ratio), lit(1)) + 1
    )
    monthly_counts = (
        rows.groupBy("month_start")
        .count()
        .withColumn("place", first_test_row - rows_before)
    )
    cutoff_month = monthly_counts.filter(col("place").between(1, col("count"))).first()
    if cutoff_month is None:
        return rows.withColumn("split", lit("test"))

    sort_keys = ["month_start", *keys]
    candidates = rows.filter(col("month_start") == cutoff_month.month_start).select(
        *sort_keys
    )
    cutoff = (
        with_distributed_row_number(candidates, [], keys, "place")
        .filter(col("place") == cutoff_month.place)
        .first()
    )
    is_test = struct(*sort_keys) >= struct(
        *[lit(cutoff[name]).alias(name) for name in sort_keys]
    )
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))
