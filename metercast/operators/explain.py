"""Explainability for fitted grid forests: feature importances, SHAP values, partial dependence and ICE curves.

A forest is evaluated once per distinct cell, so that cost is bounded by the grid size regardless of the row count.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from metercast.functions.naming import literal_map, alias_columns
from metercast.kernels.explanations import CURVE_POINTS, percentile_places
from metercast.operators.feature_grid import swap_bits
from metercast.operators.grid_forests import GridForests, GridTable
from metercast.operators.skew import (
    skew_aware_join,
    with_distributed_row_number,
    repartition_for_compute,
    get_num_partitions,
)
from metercast.session import materialize

_SHUFFLE_GROUP_SIZE_PER_REPEAT = 8

FeatureGrids = dict[str, list[float]]


def _permute_cells(table: GridTable, num_repeats: int) -> DataFrame:
    """Return each row once per repeat, with the cell of a ``donor`` row assigned by a random permutation.

    Rows are hashed into small groups, and each repeat rotates the cells within a group by one more position.
    This takes a single shuffle, regardless of the number of repeats.
    """
    num_groups = (
        table.rows.count() // (_SHUFFLE_GROUP_SIZE_PER_REPEAT * num_repeats) + 1
    )
    sorted_rows = sort_array(collect_list(struct("row_hash", "cell", "kwh")))
    partitioned = repartition_for_compute(
        table.rows.withColumn("circle", pmod("row_hash", lit(num_groups))), ["circle"]
    )
    return (
        partitioned.groupBy("circle")
        .agg(sorted_rows.alias("seats"))
        .select(
            col("seats.cell").alias("cells"), posexplode("seats").alias("seat", "row")
        )
        .withColumn("distance", explode(sequence(lit(1), lit(num_repeats))))
        .selectExpr(
            "row.cell", "row.kwh", "cells[(seat + distance) % size(cells)] AS donor"
        )
    )


def compute_feature_importance(
    table: GridTable, forest: GridForests, num_repeats: int = 10
) -> DataFrame:
    """Compute each feature's ``impurity`` importance and ``permutation`` importance (mean decrease in R2)."""
    impurity = forest.impurity_importance()
    feature_masks = {"": 0} | {
        feature: table.grid.bits_of([feature]) for feature in table.grid.features
    }
    exploded_masks = explode(literal_map(feature_masks))
    cells = (
        _permute_cells(table, num_repeats)
        .select("*", exploded_masks.alias("feature", "bits"))
        .groupBy(
            "feature", swap_bits(col("cell"), col("bits"), col("donor")).alias("cell")
        )
        .agg(count("*").alias("rows"), F.sum("kwh").alias("total"))
    )
    # MSE without the squared-target term, which is the same whichever feature is permuted.
    prediction = col("prediction")
    loss = F.sum(prediction * (col("rows") * prediction - 2 * col("total"))) / F.sum(
        "rows"
    )
    losses = (
        repartition_for_compute(cells, ["cell"])
        .withColumn("prediction", forest.predict(col("cell")))
        .groupBy("feature")
        .agg(loss.alias("loss"))
    )

    # Unpartitioned windows are safe here: there is only one row per feature.
    baseline_loss = F.max(when(col("feature") == "", col("loss"))).over(
        Window.partitionBy()
    )
    r2_decrease = try_divide(
        col("loss") - col("unshuffled"), table.rows.select(var_pop("kwh")).scalar()
    )
    return (
        losses.withColumn("unshuffled", baseline_loss)
        .filter(col("feature") != "")
        .withColumn("impurity", literal_map(impurity)[col("feature")])
        .select(
            "feature",
            "impurity",
            when(col("impurity") > 0, r2_decrease).otherwise(0.0).alias("permutation"),
            row_number()
            .over(Window.orderBy(desc("impurity"), "feature"))
            .alias("importance_rank"),
        )
    )


def _shapley_weight(feature_index: int, coalition: int, num_features: int) -> float:
    """Return the signed weight of a coalition's expectation in a feature's Shapley value."""
    is_member = coalition >> feature_index & 1
    weight = 1 / (
        num_features * math.comb(num_features - 1, coalition.bit_count() - is_member)
    )
    return weight if is_member else -weight


def compute_shap_values(table: GridTable, forest: GridForests) -> DataFrame:
    """Return the table's rows with their ``prediction``, the ``base_value`` and a ``shap_`` column per feature.

    The values are the exact tree SHAP values (Lundberg et al., 2020). For each coalition, the other features
    are masked out of the cell; the forest's expectation is computed once per distinct masked cell.
    """
    features = table.grid.features
    coalitions = range(2 ** len(features))
    excluded_masks = [
        table.grid.bits_of(
            name for i, name in enumerate(features) if not members >> i & 1
        )
        for members in coalitions
    ]
    masked_cells = (
        table.rows.select("cell")
        .distinct()
        .select("cell", posexplode(lit(excluded_masks)).alias("coalition", "bits"))
        .withColumn("view", col("cell").bitwiseOR(col("bits")))
    )
    distinct_masked_cells = (
        masked_cells.select("view")
        .distinct()
        .repartition(get_num_partitions(masked_cells))
    )
    expectations = distinct_masked_cells.withColumn("mean", forest.expect(col("view")))

    coalition = col("coalition")
    mean = col("mean")
    columns = {
        "prediction": F.max(when(coalition == coalitions[-1], mean)),
        "base_value": F.max(when(coalition == 0, mean)),
    }
    for i, name in enumerate(features):
        weights = lit(
            [_shapley_weight(i, members, len(features)) for members in coalitions]
        )
        columns[f"shap_{name}"] = F.sum(weights[coalition] * mean)
    shap_per_cell = (
        masked_cells.join(expectations, "view")
        .groupBy("cell")
        .agg(*alias_columns(columns))
    )
    return skew_aware_join(
        table.rows, materialize(shap_per_cell), ["cell"], ["row_hash"]
    )


def compute_mean_abs_shap(shap_values: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean absolute SHAP value of each feature."""
    means = shap_values.agg(
        *alias_columns({feature: avg(F.abs(f"shap_{feature}")) for feature in features})
    )
    return means.unpivot([], list(features), "feature", "mean_absolute_contribution")


def get_feature_grid_points(
    table: GridTable, feature: str, num_points: int = CURVE_POINTS
) -> list[float]:
    """Return evenly spaced points between a feature's exact ``CURVE_PERCENTILES``.

    If the feature has fewer than ``num_points`` distinct values, return those instead.
    """
    values = table.rows.select(col(feature).cast("double").alias("value"), "row_hash")
    distinct_rows = values.select("value").distinct().take(num_points)
    if len(distinct_rows) < num_points:
        return sorted(row.value for row in distinct_rows)
    positions = percentile_places(values.count())
    bounds = with_distributed_row_number(
        values, [], ["value", "row_hash"], "place"
    ).filter(col("place").isin(positions))
    return np.linspace(
        *bounds.agg(F.min("value"), F.max("value")).first(), num_points
    ).tolist()


def _explode_masked_features(
    df: DataFrame, forest: GridForests, feature_grids: FeatureGrids
) -> DataFrame:
    """Return each row once per ``feature`` in ``feature_grids``, with that feature masked out of its cell."""
    feature_masks = lit([forest.grid.bits_of([feature]) for feature in feature_grids])
    exploded = df.select(
        "*", posexplode(lit(list(feature_grids))).alias("curve", "feature")
    )
    return exploded.withColumn("bits", feature_masks[col("curve")]).withColumn(
        "cell", col("cell").bitwiseOR(col("bits"))
    )


def _predict_at_grid_points(
    df: DataFrame, forest: GridForests, feature_grids: FeatureGrids
) -> DataFrame:
    """Return each row of :func:`_explode_masked_features` once per grid point, with that point's ``prediction``."""
    values = array(*[lit(np.array(points, float)) for points in feature_grids.values()])
    codes = array(
        *[
            lit(forest.grid.encode(feature, np.array(points)))
            for feature, points in feature_grids.items()
        ]
    )
    points = df.select(
        "*", posexplode(values[col("curve")]).alias("point", "grid_value")
    )
    cell = swap_bits(col("cell"), col("bits"), codes[col("curve")][col("point")])
    return points.withColumns(
        {"point_no": col("point") + 1, "prediction": forest.predict(cell)}
    )


def partial_dependence(
    table: GridTable, forest: GridForests, feature_grids: FeatureGrids
) -> DataFrame:
    """For each feature and grid point, compute the mean prediction over all rows with the feature set to that point."""
    cells = (
        _explode_masked_features(table.rows, forest, feature_grids)
        .groupBy("curve", "feature", "bits", "cell")
        .count()
    )
    weighted_mean = F.sum(col("count") * col("prediction")) / F.sum("count")
    predictions = _predict_at_grid_points(
        repartition_for_compute(cells, ["cell"]), forest, feature_grids
    )
    return predictions.groupBy("feature", "point_no", "grid_value").agg(
        weighted_mean.alias("mean_prediction")
    )


def individual_curves(
    table: GridTable,
    forest: GridForests,
    feature_grids: FeatureGrids,
    sample_size: int = 1000,
) -> DataFrame:
    """Compute individual conditional expectation (ICE) curves for a reproducible random sample of rows."""
    sample = (
        table.rows.select(*table.keys, "cell", "row_hash")
        .orderBy("row_hash", *table.keys)
        .limit(sample_size)
    )
    return _predict_at_grid_points(
        _explode_masked_features(
            repartition_for_compute(sample, ["cell"]), forest, feature_grids
        ),
        forest,
        feature_grids,
    )
