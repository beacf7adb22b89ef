"""Aggregate raw readings to one row per pod and month.

A pod and month can have any number of raw rows, so duplicates are always resolved with aggregations,
which Spark partially computes before the shuffle, rather than with a window over the raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from metercast.functions.dates import month_start, calendar_months_between
from metercast.functions.naming import alias_columns
from metercast.functions.numbers import sum_columns, exact_sum, null_to_zero
from metercast.names import MEASURES, POD_MONTH_KEYS, REQUEST_POD_KEYS
from metercast.operators.measures import stack_measures
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

COLLAPSE_STRATEGIES = ("first", "sum", "mean")


def with_month_start(readings: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of each row's reporting month."""
    return readings.withColumn("month_start", month_start("reporting_month"))


def monthly_sums(
    lines: DataFrame, measures: Sequence[str] = MEASURES, **extras: Column
) -> DataFrame:
    """Compute exact sums of billing lines per pod and month, for batch or streaming input.

    An all-null measure stays null. ``extras`` are additional aggregates over the same lines.
    """
    sum_exprs = {measure: F.sum(measure) for measure in measures}
    return (
        with_month_start(lines)
        .groupBy(*POD_MONTH_KEYS)
        .agg(*alias_columns(sum_exprs | extras))
    )


def monthly_values(
    lines: DataFrame, measures: Sequence[str] = MEASURES, **extras: Column
) -> DataFrame:
    """Compute :func:`monthly_sums` as floats, which the models require and which is several times cheaper."""
    sum_exprs = {measure: exact_sum(measure) for measure in measures}
    return (
        with_month_start(lines)
        .groupBy(*POD_MONTH_KEYS)
        .agg(*alias_columns(sum_exprs | extras))
    )


def deduplicate_readings(
    history: DataFrame,
    keys: Sequence[str] = REQUEST_POD_KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Deduplicate on keys, month and all measures, keeping the first row and adding the row count as ``copies``."""
    return (
        with_month_start(history)
        .groupBy(*keys, "month_start", *measures)
        .agg(
            F.min("row_seq").alias("row_seq"),
            min_by("tariff_id", "row_seq").alias("tariff_id"),
            count("*").alias("copies"),
        )
        .select("row_seq", *keys, "tariff_id", "month_start", *measures, "copies")
    )


def keep_max_readings(
    history: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    **extras: Column,
) -> DataFrame:
    """Keep the row with the highest total consumption per key and month, for batch or streaming input.

    This prevents a zero placeholder from replacing a real reading. Ties are broken by earliest arrival.
    ``total_kwh`` is the selected row's total, and ``extras`` are additional aggregates over the whole group.
    """
    value_cols = [
        name
        for name in ("row_seq", "customer_id", "tariff_id", *measures, "total_kwh")
        if name not in keys
    ]
    max_reading = min_by(struct(*value_cols), struct(-col("total_kwh"), "row_seq"))
    return (
        with_month_start(history)
        .withColumn("total_kwh", sum_columns(measures))
        .groupBy(*keys, "month_start")
        .agg(max_reading.alias("winner"), *alias_columns(extras))
        .select(*keys, "month_start", "winner.*", *extras)
        .withColumn("total_kwh", col("total_kwh").cast("decimal(24,2)"))
    )


def _collapse_expr(measure: str, strategy: str) -> Column:
    if strategy == "first":
        return min_by(measure, "row_seq").cast("double")
    if strategy == "sum":
        return null_to_zero(exact_sum(measure))
    if strategy == "mean":
        return try_divide(exact_sum(measure), count(measure))
    raise ValueError(
        f"Unknown strategy {strategy!r}; use one of {', '.join(COLLAPSE_STRATEGIES)}"
    )


def collapse_months(
    history: DataFrame,
    keys: Sequence[str],
    strategy: str = "first",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate to one row per key and month, using the first reading received, the sum or the mean."""
    agg_exprs = {measure: _collapse_expr(measure, strategy) for measure in measures}
    return (
        with_month_start(history)
        .groupBy(*keys, "month_start")
        .agg(*alias_columns(agg_exprs))
    )


def compare_collapse_strategies(
    history: DataFrame, keys: Sequence[str] = REQUEST_POD_KEYS
) -> DataFrame:
    """Return one row per series and month, with a column for each :func:`collapse_months` strategy."""
    agg_exprs = {
        f"{strategy}_{measure}": _collapse_expr(measure, strategy)
        for measure in MEASURES
        for strategy in COLLAPSE_STRATEGIES
    }
    grouped = with_month_start(history).groupBy(*keys, "month_start")
    return stack_measures(
        grouped.agg(count("*").alias("reading_rows"), *alias_columns(agg_exprs)),
        [*keys, "month_start", "reading_rows"],
        lambda measure: {
            f"{strategy}_kwh": col(f"{strategy}_{measure}")
            for strategy in COLLAPSE_STRATEGIES
        },
    )


def fill_gaps(
    monthly: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Insert missing months between each key's first and last, flag them as ``added`` and fill nulls with 0."""
    next_month = lead("month_start").over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    gap_size = null_to_zero(calendar_months_between("month_start", "next_month") - 1)
    is_added = col("offset") > 0
    return (
        monthly.withColumn("next_month", next_month)
        .withColumn("offset", explode(sequence(lit(0), gap_size)))
        .select(
            *keys,
            add_months("month_start", "offset").alias("month_start"),
            *[
                null_to_zero(when(~is_added, col(measure).cast("double"))).alias(
                    measure
                )
                for measure in measures
            ],
            is_added.alias("added"),
        )
    )


def filter_top_customers(readings: DataFrame, top_n: int = 4) -> DataFrame:
    """Filter to the top customers by row count and add ``customer_rank``, breaking ties by lowest customer ID."""
    sort_cols = [desc("count"), "customer_id"]
    # The limit bounds both the unpartitioned window and the broadcast.
    top_customers = (
        readings.groupBy("customer_id").count().orderBy(*sort_cols).limit(top_n)
    )
    ranks = top_customers.select(
        "customer_id",
        row_number().over(Window.orderBy(*sort_cols)).alias("customer_rank"),
    )
    return readings.join(broadcast(ranks), "customer_id")


def count_entities(history: DataFrame) -> DataFrame:
    """Count rows and pods per request and customer, and add each request's distinct customer and pod counts."""
    pod_stats = history.groupBy(*REQUEST_POD_KEYS).count()
    customer_stats = pod_stats.groupBy("request_id", "customer_id").agg(
        F.sum("count").alias("reading_rows"), count("*").alias("pods")
    )
    request_stats = pod_stats.groupBy("request_id").agg(
        count_distinct("customer_id").alias("request_customers"),
        count_distinct("pod_id").alias("request_pods"),
    )
    return skew_aware_join(
        customer_stats, materialize(request_stats), ["request_id"], ["customer_id"]
    )


def estimate_entity_counts(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the exact line count and HyperLogLog estimates of distinct customers and pods per month and tariff.

    The default precision has a standard error of 0.8% and uses at most 16 kB per sketch.
    """

    def approx_distinct(id_column: str) -> Column:
        sketch = hll_sketch_agg(xxhash64(id_column), precision_bits)
        # A merged sketch is estimated from its registers only, so the self-union makes the result order-independent.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    count_exprs = {
        "line_count": count("*"),
        "customers": approx_distinct("customer_id"),
        "pods": approx_distinct("pod_id"),
    }
    return (
        with_month_start(lines)
        .groupBy("month_start", "tariff_id")
        .agg(*alias_columns(count_exprs))
    )


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in the given sort order, for inspecting a source."""
    return df.orderBy(*order_by).limit(num_rows)
