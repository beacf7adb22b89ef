"""Resolve and validate forecast tasks and requests, including their measures, customers, horizon and method."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_except,
    col,
    count,
    explode,
    lit,
    sequence,
    size,
    stack,
    struct,
    when,
)

from metercast.functions.dates import forecast_horizon
from metercast.functions.numbers import null_to_zero
from metercast.functions.selections import listed_items
from metercast.functions.text import normalize_method_name
from metercast.names import HORIZON_COLUMNS, MEASURES, Method, Status
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

# JSON key that holds a request's selected measures.
MEASURE_LIST_KEY = "VariableID"


def with_method(requests: DataFrame, methods: DataFrame) -> DataFrame:
    """Inner join requests to ``methods``, adding ``method_name`` and the normalized ``method``."""
    normalized_methods = methods.withColumn(
        "method", normalize_method_name(col("method_name"))
    )
    return skew_aware_join(requests, normalized_methods, ["method_id"], ["request_id"])


def with_horizon(requests: DataFrame) -> DataFrame:
    """Add ``horizon_start`` and ``horizon_months``, dropping requests whose date range contains no month start."""
    return requests.withColumns(forecast_horizon("start_date", "end_date")).filter(
        col("horizon_months") > 0
    )


def explode_horizon(requests: DataFrame) -> DataFrame:
    """Explode to one row per request and forecast month, with a 1-based ``step``."""
    steps = with_horizon(requests).withColumn(
        "step", explode(sequence(lit(1), "horizon_months"))
    )
    return steps.withColumn("month_start", add_months("horizon_start", col("step") - 1))


def get_earliest_submissions(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each task's earliest submission of a known request and its total number of ``submissions``.

    ``request_id`` is null if no submission matches ``requests``. Null timestamps sort first, and ties
    are broken by lowest request ID. ``tasks`` may be a streaming DataFrame.
    """
    known_requests = requests.select("request_id", lit(True).alias("known"))
    earliest_submission = F.min(when(col("known"), struct("created_at", "request_id")))
    return (
        skew_aware_join(tasks, known_requests, ["request_id"], ["task_id"], "left")
        .groupBy("task_id")
        .agg(earliest_submission.alias("earliest"), count("*").alias("submissions"))
        .select("task_id", "earliest.request_id", "earliest.created_at", "submissions")
    )


def resolve_tasks(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each task to the request it runs, dropping tasks with no match in ``requests``."""
    return skew_aware_join(
        get_earliest_submissions(tasks, requests).drop("submissions"),
        requests,
        ["request_id"],
        ["task_id"],
    )


def with_history_flag(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``has_history``, which is true if the request has at least one reading."""
    history_flags = (
        history.select("request_id").distinct().withColumn("has_history", lit(True))
    )
    return requests.join(history_flags, "request_id", "left").fillna(
        {"has_history": False}
    )


def missing_input_reason() -> Column:
    """Return the status for a missing request or history, as a ``when`` chain that the caller can extend."""
    return when(col("request_id").isNull(), Status.NO_REQUEST).when(
        ~col("has_history"), Status.NO_HISTORY
    )


def validate_tasks(
    tasks: DataFrame, requests: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per task with its request's method, parameters and horizon, and the validation ``outcome``.

    ``requests`` must come from :func:`with_method`. Only tasks with the outcome ``ready`` should be forecast.
    """
    request_cols = [
        "request_id",
        "method",
        "method_name",
        "model_parameters",
        *HORIZON_COLUMNS,
    ]
    request_details = with_history_flag(
        requests.withColumns(forecast_horizon("start_date", "end_date")).select(
            *request_cols
        ),
        history,
    )
    outcome = (
        missing_input_reason()
        .when(
            col("method").isNull() | ~col("method").isin(*Method.ALL),
            Status.UNKNOWN_METHOD,
        )
        .when(col("horizon_months") == 0, Status.NO_HORIZON)
        .otherwise(Status.READY)
    )
    joined = skew_aware_join(
        get_earliest_submissions(tasks, requests),
        request_details,
        ["request_id"],
        ["task_id"],
        "left",
    )
    return joined.withColumn("outcome", outcome).select(
        "task_id",
        "request_id",
        "method",
        "method_name",
        "model_parameters",
        "outcome",
        "horizon_start",
        null_to_zero(when(col("outcome") == Status.READY, col("horizon_months"))).alias(
            "horizon_months"
        ),
    )


def get_history_before_horizon(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the readings before the horizon, joined to their requests, for model training."""
    joined = skew_aware_join(history, requests, ["request_id"], ["row_seq"])
    return joined.filter(col("reporting_month") < col("horizon_start"))


def get_history_in_horizon(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the readings within the horizon, joined to their requests, for forecast evaluation."""
    reporting_month = col("reporting_month")
    horizon_start = col("horizon_start")
    joined = skew_aware_join(history, requests, ["request_id"], ["row_seq"])
    return joined.filter(
        (reporting_month >= horizon_start)
        & (reporting_month < add_months(horizon_start, "horizon_months"))
    )


def with_selections(requests: DataFrame) -> DataFrame:
    """Parse each request's JSON columns into the ``customer_ids`` and ``measure_names`` arrays."""
    return requests.withColumns(
        {
            "customer_ids": listed_items(col("customer_json")),
            "measure_names": listed_items(col("var_json"), MEASURE_LIST_KEY),
        }
    )


def explode_selections(requests: DataFrame) -> DataFrame:
    """Explode to one row per request, ``kind`` (customer or measure) and selected ``item``."""
    stack_expr = stack(
        lit(2), lit("customer"), "customer_ids", lit("measure"), "measure_names"
    )
    stacked = with_selections(requests).select(
        "request_id", stack_expr.alias("kind", "items")
    )
    return stacked.select("request_id", "kind", explode("items").alias("item"))


def resolve_selections(
    requests: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each request's ``passthrough_cols`` and its selected ``customer_ids`` and ``measure_names``.

    An empty measure list selects all measures. Requests that list an unknown measure are dropped.
    """
    # Materialize first so that the filters below do not each re-parse the JSON.
    selections = materialize(
        with_selections(requests).select(
            "request_id", *passthrough_cols, "customer_ids", "measure_names"
        )
    )
    selected_measures = col("measure_names")
    all_measures = lit(list(MEASURES))
    valid_selections = selections.filter(
        size(array_except(selected_measures, all_measures)) == 0
    )
    return valid_selections.withColumn(
        "measure_names",
        when(size(selected_measures) > 0, selected_measures).otherwise(all_measures),
    )


def get_selected_readings(
    lines: DataFrame,
    selections: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the monthly readings of each request's customers, with the other :func:`resolve_selections` columns.

    ``aggregate_fn`` runs only on the selected customers' lines, and only once, even if several requests select them.
    """
    request_customers = selections.withColumn(
        "customer_id", explode("customer_ids")
    ).drop("customer_ids")
    customers = request_customers.select("customer_id").distinct()
    selected_lines = skew_aware_join(
        lines, customers, ["customer_id"], ["pod_id", "reporting_month"], "left_semi"
    )
    return skew_aware_join(
        aggregate_fn(selected_lines),
        request_customers,
        ["customer_id"],
        ["pod_id", "month_start"],
    )


def filter_selected_measures(df: DataFrame) -> DataFrame:
    """Filter long-format rows or series derived from :func:`get_selected_readings` to the requested measures."""
    return df.filter(array_contains("measure_names", col("measure_name"))).drop(
        "measure_names"
    )
