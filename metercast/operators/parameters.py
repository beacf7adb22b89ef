"""Parse user-supplied parameter strings, such as ``(1,1,1)(0,1,1,12)``, into typed model settings.

Each operator adds the settings to a requests DataFrame, along with ``origin``: ``given``, ``default`` for
unspecified parameters, or ``unparsed`` for malformed ones. The operators never raise on malformed input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    forall,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    transform,
    trim,
    when,
)

from metercast.functions.numbers import all_of
from metercast.functions.text import NUMBER_PATTERN, is_blank, lower_case, matches
from metercast.names import Method

# Defaults apply when a request specifies no parameters; fallbacks apply when parsing fails.
DEFAULT_PARAMETERS = {
    Method.ARIMA: "(3,3,3)",
    Method.SARIMA: "(1,1,1)(1,1,1,4)",
    Method.FOREST: "(50,10,2,1,3,true)",
    Method.BOOSTING: "(5,2,0.3,0.3,0.8)",
}
FALLBACK_ORDERS = "(0,0,0)(0,0,0,0)"
FALLBACK_FOREST_PARAMETERS = "(100,10,2,1,5,true)"
FALLBACK_BOOSTING_PARAMETERS = "(0,0,0,0,0)"
# Values that enable bootstrapping.
TRUTHY_VALUES = ("true", "tru", "1", "yes")

ARIMA_ORDERS = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "period")
FOREST_SETTINGS = (
    "trees",
    "max_depth",
    "min_split",
    "min_leaf",
    "feature_rule",
    "feature_value",
    "bootstrap",
)
BOOSTING_SETTINGS = (
    "trees",
    "max_depth",
    "learning_rate",
    "row_share",
    "feature_share",
)

_GROUP_PATTERN = r"\(([^)]*)\)"
_UNSIGNED_PATTERN = r"[0-9]{1,9}"
_INTEGER_PATTERN = rf"[+-]?{_UNSIGNED_PATTERN}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+)"
_MAX_SETTING_VALUE = 1e9


def _extract_groups(text: Column) -> Column:
    return regexp_extract_all(text, lit(_GROUP_PATTERN))


def _matches_fields(group: Column, *patterns: str) -> Column:
    """Return whether the group fully matches the comma-separated patterns, ignoring spaces around each field."""
    return matches(group, ",".join(f" *+(?:{pattern}) *+" for pattern in patterns))


def _with_parsed_fields(
    requests: DataFrame,
    use_default: Column,
    is_valid: Column,
    default: Column,
    fallback: str,
    groups: int = 1,
) -> DataFrame:
    """Add ``origin`` and the trimmed, lowercased ``fields`` of the given, default or fallback parameter string."""
    origin = col("origin")
    text = (
        when(origin == "given", col("model_parameters"))
        .when(origin == "default", default)
        .otherwise(fallback)
    )
    fields = split(array_join(F.slice(_extract_groups(text), 1, groups), ","), ",")
    return requests.withColumn(
        "origin",
        when(use_default, "default").when(is_valid, "given").otherwise("unparsed"),
    ).withColumn("fields", transform(fields, lambda field: lower_case(trim(field))))


def _get_field(index: int) -> Column:
    return get("fields", index)


def _normalize_max_depth(depth: Column) -> Column:
    """Convert a depth below 1 to null, meaning unlimited."""
    return when(depth >= 1, depth)


def is_valid_fraction(value: Column) -> Column:
    """Return whether the value is in (0, 1]."""
    return (value > 0) & (value <= 1)


def with_arima_orders(requests: DataFrame) -> DataFrame:
    """Add the ``ARIMA_ORDERS`` columns. The last four are null unless a second, seasonal group is present."""
    text = col("model_parameters")
    nonseasonal = get(_extract_groups(text), 0)
    seasonal = get(_extract_groups(text), 1)
    is_valid = _matches_fields(nonseasonal, *[_UNSIGNED_PATTERN] * 3) & (
        seasonal.isNull() | _matches_fields(seasonal, *[_UNSIGNED_PATTERN] * 4)
    )
    default = when(
        col("method") == Method.SARIMA, DEFAULT_PARAMETERS[Method.SARIMA]
    ).otherwise(DEFAULT_PARAMETERS[Method.ARIMA])
    parsed_df = _with_parsed_fields(
        requests, is_blank(text), is_valid, default, FALLBACK_ORDERS, groups=2
    )
    return parsed_df.withColumns(
        {name: _get_field(i).cast("int") for i, name in enumerate(ARIMA_ORDERS)}
    ).drop("fields")


def with_forest_settings(requests: DataFrame) -> DataFrame:
    """Add the ``FOREST_SETTINGS`` columns and ``usable``, which flags settings valid for a random forest."""
    text = col("model_parameters")
    too_few_fields = text.isNull() | (regexp_count(text, lit(",")) < 5)
    max_features_pattern = f"(?i:sqrt|log2|none)|{_INTEGER_PATTERN}|{_DECIMAL_PATTERN}|"
    is_valid = _matches_fields(
        get(_extract_groups(text), 0),
        *[_INTEGER_PATTERN] * 4,
        max_features_pattern,
        "[^,]*+",
    )

    max_features = _get_field(4)
    settings = {
        "trees": _get_field(0).cast("int"),
        "max_depth": _normalize_max_depth(_get_field(1).cast("int")),
        "min_split": _get_field(2).cast("int"),
        "min_leaf": _get_field(3).cast("int"),
        "feature_rule": when(max_features.isin("sqrt", "log2"), max_features)
        .when(max_features.isin("none", ""), "all")
        .when(max_features.contains("."), "fraction")
        .otherwise("count"),
        "feature_value": max_features.try_cast("double"),
        "bootstrap": _get_field(5).isin(*TRUTHY_VALUES),
    }
    rule = col("feature_rule")
    value = col("feature_value")
    is_usable = (
        (col("trees") >= 1)
        & (col("min_split") >= 2)
        & (col("min_leaf") >= 1)
        & when(rule == "count", value >= 1)
        .when(rule == "fraction", is_valid_fraction(value))
        .otherwise(True)
    )
    parsed_df = _with_parsed_fields(
        requests,
        too_few_fields,
        is_valid,
        lit(DEFAULT_PARAMETERS[Method.FOREST]),
        FALLBACK_FOREST_PARAMETERS,
    )
    return (
        parsed_df.withColumns(settings).withColumn("usable", is_usable).drop("fields")
    )


def with_boosting_settings(requests: DataFrame) -> DataFrame:
    """Add the ``BOOSTING_SETTINGS`` columns and ``usable``, which flags settings valid for gradient boosting."""
    text = col("model_parameters")
    group = get(_extract_groups(text), 0)
    in_range = forall(
        split(group, ","),
        lambda field: F.abs(field.try_cast("double")) < _MAX_SETTING_VALUE,
    )
    is_valid = _matches_fields(group, *[NUMBER_PATTERN] * 5) & in_range

    settings = {
        name: _get_field(i).cast("double") for i, name in enumerate(BOOSTING_SETTINGS)
    }
    settings |= {
        "trees": settings["trees"].cast("int"),
        "max_depth": _normalize_max_depth(settings["max_depth"].cast("int")),
    }
    is_usable = (col("trees") >= 1) & all_of(
        is_valid_fraction(col(name)) for name in BOOSTING_SETTINGS[2:]
    )
    default = lit(DEFAULT_PARAMETERS[Method.BOOSTING])
    parsed_df = _with_parsed_fields(
        requests, is_blank(text), is_valid, default, FALLBACK_BOOSTING_PARAMETERS
    )
    return (
        parsed_df.withColumns(settings).withColumn("usable", is_usable).drop("fields")
    )


def parse_tree_settings(
    spark: SparkSession, method: str, parameters: str | None
) -> dict:
    """Parse a tree method's parameter string into a dict, raising ``ValueError`` for out-of-range settings."""
    request_df = spark.range(1).select(
        lit(parameters).cast("string").alias("model_parameters")
    )
    parse_fn, setting_names = {
        Method.FOREST: (with_forest_settings, FOREST_SETTINGS),
        Method.BOOSTING: (with_boosting_settings, BOOSTING_SETTINGS),
    }[method]
    parsed_row = parse_fn(request_df).first()
    if not parsed_row.usable:
        raise ValueError(f"The settings {parameters} are out of range for {method}")
    return {name: parsed_row[name] for name in setting_names}
