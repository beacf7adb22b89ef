"""Feature engineering for monthly readings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from metercast.functions.dates import (
    CALENDAR_FEATURES,
    calendar_terms,
    month_year_features,
    month_index,
)
from metercast.functions.naming import alias_columns
from metercast.functions.numbers import sum_columns, snap_to_zero, null_to_zero
from metercast.functions.windows import monthly_window, row_lags
from metercast.names import MEASURES, POD_KEYS
from metercast.operators.measures import (
    cast_measures_to_double,
    select_measures,
    stack_measures,
)
from metercast.operators.readings import fill_gaps
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

SHORT_LAGS = (1, 2, 3)
YEARLY_LAGS = (12, 24, 36, 48, 60)
CALENDAR_REGRESSORS = (*CALENDAR_FEATURES, "holidays")
LAG_FEATURES = ("month_no", "year_no", *[f"lag_{lag}" for lag in SHORT_LAGS])
ID_FREQUENCY_COLUMNS = {
    "customer_id": "customer_share",
    "pod_id": "pod_share",
    "tariff_id": "tariff_share",
}

WindowFeatureBuilder = Callable[[Column, WindowSpec, Sequence[int]], dict[str, Column]]


def with_month_index(
    monthly_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Cast the measures to double and add the ``month_index`` that window features require."""
    return cast_measures_to_double(monthly_df, measures).withColumn(
        "month_index", month_index("month_start")
    )


def build_window_features(
    monthly_df: DataFrame,
    feature_builder: WindowFeatureBuilder,
    periods: Sequence[int],
    keys: Sequence[str] = POD_KEYS,
    keep: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return one row per series and month with ``kwh`` and the features from a ``functions.windows`` builder."""
    window = monthly_window(keys)
    return stack_measures(
        with_month_index(monthly_df, measures),
        [*keys, "month_start", *keep],
        lambda measure: {
            "kwh": col(measure),
            **feature_builder(col(measure), window, periods),
        },
        measures,
    )


def mean_filled_lags(
    value: Column, series: WindowSpec, lags: Sequence[int]
) -> dict[str, Column]:
    """Build row lags, imputing nulls with each lag's series mean; ``imputed`` counts the filled values per row."""
    unbounded_window = series.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    features, imputed_flags = {}, []
    for name, lag in row_lags(value, series, lags).items():
        mean = avg(lag).over(unbounded_window)
        features[name] = coalesce(lag, snap_to_zero(mean))
        imputed_flags.append((lag.isNull() & mean.isNotNull()).cast("int"))
    return {**features, "imputed": sum_columns(imputed_flags)}


def build_filled_lag_table(
    monthly_df: DataFrame, measure: str = "standard_kwh", keys: Sequence[str] = POD_KEYS
) -> DataFrame:
    """Build one measure's training table with the target ``kwh`` and ``LAG_FEATURES``, filling null lags with 0.

    Months with a null target are dropped after the lags are computed, so later lags stay aligned.
    """
    lags = row_lags(col(measure), monthly_window(keys), SHORT_LAGS)
    features = month_year_features("month_start") | {
        name: null_to_zero(lag) for name, lag in lags.items()
    }
    readings_df = with_month_index(
        select_measures(monthly_df, [*keys, "month_start"], [measure]), [measure]
    )
    training_df = readings_df.select(
        *keys, "month_start", col(measure).alias("kwh"), *alias_columns(features)
    )
    return training_df.filter(col("kwh").isNotNull())


def build_exogenous_table(
    monthly_df: DataFrame, calendar_df: DataFrame, keys: Sequence[str] = POD_KEYS
) -> DataFrame:
    """Fill gaps in each series and add exogenous regressors: yearly lags and monthly calendar columns."""
    # Safe to broadcast: the calendar has one row per month regardless of data volume.
    joined_df = fill_gaps(monthly_df, keys).join(broadcast(calendar_df), "month_start")
    return build_window_features(
        joined_df, row_lags, YEARLY_LAGS, keys, keep=CALENDAR_REGRESSORS
    )


def with_lag_interactions(df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Add interactions of each lag with the month's sine and cosine, so its effect can vary by season."""
    terms = calendar_terms("month_start")
    cyclical = {"sin": terms["month_sin"], "cos": terms["month_cos"]}
    return df.withColumns(
        {
            f"lag_{lag}_{name}": col(f"lag_{lag}") * cyclical[name]
            for lag in lags
            for name in cyclical
        }
    )


def _id_struct(group_keys: Sequence[str]) -> Column:
    # A struct makes the join null-safe: its null fields compare equal, unlike plain join keys.
    return struct(struct(*group_keys).alias("group"), *ID_FREQUENCY_COLUMNS).alias(
        "_ids"
    )


def compute_id_frequencies(
    df: DataFrame, group_keys: Sequence[str], count_filter: Column | None = None
) -> DataFrame:
    """Compute the frequencies for :func:`with_frequency_encoding` per distinct ``_ids`` struct of group and IDs."""
    row_count = count("*") if count_filter is None else count_if(count_filter)
    combinations_df = materialize(
        df.groupBy(*group_keys, *ID_FREQUENCY_COLUMNS)
        .agg(row_count.alias("rows"))
        .select(_id_struct(group_keys), "rows")
    )

    # Each combination contributes to its group total and to the count of each of its IDs.
    ids = array(lit(None), *[col("_ids")[name] for name in ID_FREQUENCY_COLUMNS])
    exploded_df = combinations_df.select("*", posexplode(ids).alias("kind", "id"))
    exploded_df = exploded_df.withColumn("part", struct("_ids.group", "kind", "id"))
    counts_df = materialize(
        exploded_df.groupBy("part").agg(F.sum("rows").alias("part_rows"))
    )

    def get_count(kind: int) -> Column:
        return F.max(when(col("kind") == kind, col("part_rows")))

    frequencies = {
        name: null_to_zero(try_divide(get_count(kind), get_count(0)))
        for kind, name in enumerate(ID_FREQUENCY_COLUMNS.values(), 1)
    }
    return materialize(
        skew_aware_join(exploded_df, counts_df, ["part"], ["_ids"])
        .groupBy("_ids")
        .agg(*alias_columns(frequencies))
    )


def with_frequency_encoding(
    df: DataFrame,
    group_keys: Sequence[str],
    row_key: Sequence[str],
    count_filter: Column | None = None,
) -> DataFrame:
    """Frequency-encode customer, pod and tariff within each group, treating a null tariff as its own category.

    Only rows matching ``count_filter`` are counted, so future rows can reuse the training encodings,
    with 0 for IDs unseen in training. Frequencies are computed on the distinct ID combinations and
    joined back once. ``row_key`` distinguishes the rows within a combination.
    """
    keyed_df = df.withColumn("_ids", _id_struct(group_keys))
    return skew_aware_join(
        keyed_df,
        compute_id_frequencies(df, group_keys, count_filter),
        ["_ids"],
        row_key,
    ).drop("_ids")
