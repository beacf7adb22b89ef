"""Grid forest validation: out-of-bag curves, learning curves and recursive feature elimination."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    floor,
    lit,
    posexplode,
    size,
    try_divide,
    var_pop,
    when,
)

from metercast.functions.arrays import generate_array
from metercast.functions.naming import alias_columns
from metercast.functions.numbers import sum_columns, snap_to_zero
from metercast.operators.grid_forests import (
    ForestParams,
    GridForests,
    GridTable,
    compute_bootstrap_sums,
    fit_grid_forests,
    grow_forests,
    is_in_bag,
    compute_bootstrap_sums_by_mask,
)
from metercast.operators.skew import repartition_for_compute
from metercast.session import materialize

TRAIN_PERMILLES = (100, 325, 550, 775, 1000)

_UNUSED, _TRAINED, _VALIDATED = range(3)
_ELIMINATION_STEP_SCHEMA = pa.schema(
    {"features": pa.list_(pa.string()), "dropped": pa.string(), "cv_mae": pa.float64()}
)


def _compute_oob_sums(
    forest: GridForests, trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial sums needed for the out-of-bag R2, per batch and ensemble size."""
    for batch in batches:
        unique_cells, inverse = np.unique(batch["cell"].to_numpy(), return_inverse=True)
        predictions = np.zeros((trees, len(batch)))
        oob_mask = np.zeros((trees, len(batch)), bool)
        if tree_ids := forest.tree_numbers.get(0):
            predictions[tree_ids] = forest.tree_values(unique_cells)[:, inverse]
            oob_mask[tree_ids] = (
                ~batch["in_bag"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, trees)
                .T[tree_ids]
            )
        oob_counts = oob_mask.cumsum(axis=0)
        is_scored, deviations = oob_counts > 0, batch["deviation"].to_numpy()
        residuals = batch["kwh"].to_numpy() - (predictions * oob_mask).cumsum(
            axis=0
        ) / np.maximum(oob_counts, 1)
        terms = {
            "scored_rows": 1,
            "deviations": deviations,
            "squares": deviations**2,
            "squared_misses": residuals**2,
        }
        sums = {name: (is_scored * term).sum(axis=1) for name, term in terms.items()}
        yield pa.record_batch(
            {
                "trees": np.arange(trees) + 1,
                "total_rows": np.full(trees, len(batch)),
                **sums,
            }
        )


def compute_oob_curve(
    table: GridTable, shape: ForestParams = ForestParams()
) -> DataFrame:
    """Compute the out-of-bag R2 for each ensemble size, using the first ``trees`` trees of the forest."""
    rows = table.rows.select(
        "cell",
        "kwh",
        (col("kwh") - table.rows.select(avg("kwh")).scalar()).alias("deviation"),
        generate_array(lit(shape.trees), is_in_bag).alias("in_bag"),
    )
    sums = rows.mapInArrow(
        partial(_compute_oob_sums, fit_grid_forests(table, shape), shape.trees),
        "trees bigint, total_rows bigint, scored_rows bigint, deviations double, squares double, squared_misses double",
    )
    total_sum_squares = snap_to_zero(
        F.sum("squares")
        - try_divide(F.pow(F.sum("deviations"), 2), F.sum("scored_rows"))
    )
    return sums.groupBy(col("trees").cast("int").alias("trees")).agg(
        F.sum("total_rows").alias("total_rows"),
        F.sum("scored_rows").alias("scored_rows"),
        (1 - try_divide(F.sum("squared_misses"), total_sum_squares)).alias("oob_r2"),
    )


def _get_fold_role(
    row_number: int, fold_offset: int, fold_end: int, train_end: int
) -> int:
    """Return whether a row is used for validation, used for training or unused in a fold."""
    if fold_offset < row_number <= fold_end:
        return _VALIDATED
    return _TRAINED if row_number <= train_end else _UNUSED


def compute_learning_curve(
    table: GridTable,
    order_by: Sequence[str],
    permilles: Sequence[int] = TRAIN_PERMILLES,
    folds: int = 5,
    shape: ForestParams = ForestParams(),
) -> DataFrame:
    """Compute the training and validation mean squared error for each training set size.

    The ordered rows are split into contiguous folds. For each fold and size, a forest is trained on the
    first rows outside the fold. Bootstrap samples for all forests are drawn in a single pass.
    """
    numbered = table.numbered(order_by)
    row_count = numbered.rows.count()
    row_number = col("place")
    fold_sizes = [
        row_count // folds + (fold < row_count % folds) for fold in range(folds)
    ]
    train_sizes = [
        max((row_count - fold_sizes[0]) * permille // 1000, 1) for permille in permilles
    ]

    spans = [
        (
            fold_end - fold_size,
            fold_end,
            (
                train_size
                if train_size <= fold_end - fold_size
                else train_size + fold_size
            ),
        )
        for train_size in train_sizes
        for fold_size, fold_end in zip(fold_sizes, accumulate(fold_sizes))
    ]
    # Within each forest, rows between adjacent boundaries share a role, so roles are computed per segment.
    boundaries = sorted({end for span in spans for end in span} - {0}) or [0]
    roles = [[_get_fold_role(end, *span) for span in spans] for end in boundaries]
    segment = sum_columns(
        [lit(0), *[(row_number > end).cast("int") for end in boundaries[:-1]]]
    )
    bitmasks = [
        sum(
            1 << forest for forest, role in enumerate(segment_roles) if role == _TRAINED
        )
        for segment_roles in roles
    ]
    membership = array(*[lit(str(mask)).cast("bigint") for mask in bitmasks])[segment]
    forests = grow_forests(
        compute_bootstrap_sums_by_mask(numbered, membership, len(spans), shape.trees),
        numbered,
        shape,
    )

    cell_stats = numbered.rows.groupBy("cell", segment.alias("stretch")).agg(
        count("*").alias("rows"),
        avg("kwh").alias("mean"),
        var_pop("kwh").alias("variance"),
    )
    residual = col("mean") - forests.predict(col("cell"), col("forest"))
    errors = (
        repartition_for_compute(cell_stats, ["cell"])
        .select("*", posexplode(lit(roles)[col("stretch")]).alias("forest", "role"))
        .filter(col("role") != _UNUSED)
        # Sort so that each batch scores many cells with one forest, rather than a few cells with every forest.
        .sortWithinPartitions("forest", "cell")
        .withColumn("is_train", col("role") == _TRAINED)
        .withColumn(
            "squared_error", col("rows") * (F.pow(residual, 2) + col("variance"))
        )
        .groupBy("forest", "is_train")
        .agg((F.sum("squared_error") / F.sum("rows")).alias("mse"))
    )
    size_idx = floor(col("forest") / folds).cast("int")
    is_train = col("is_train")
    labels = {
        "train_permille": lit(list(permilles))[size_idx],
        "train_rows": lit(train_sizes)[size_idx].cast("bigint"),
    }
    return errors.groupBy(*alias_columns(labels)).agg(
        avg(when(is_train, col("mse"))).alias("train_mse"),
        avg(when(~is_train, col("mse"))).alias("validation_mse"),
    )


def eliminate_features(
    table: GridTable, folds: int = 3, shape: ForestParams = ForestParams()
) -> DataFrame:
    """Run cross-validated recursive feature elimination, dropping the least important feature at each step.

    Returns one row per feature set, with its ``cv_mae`` and the feature ``dropped`` next. ``is_chosen`` marks
    the set with the lowest error, breaking ties by fewest features.
    """
    shuffled = table.numbered(["row_hash", *table.keys])
    fold = (col("place") % folds).cast("int")
    sums = materialize(
        compute_bootstrap_sums(
            shuffled, [fold != held_out for held_out in range(folds)], shape.trees
        )
    )

    steps, features = [], table.grid.features
    while features:
        forests = grow_forests(sums, table, shape, features)
        abs_error = F.abs(col("kwh") - forests.predict(col("cell"), fold))
        errors = shuffled.rows.withColumns({"fold": fold, "miss": abs_error})
        (cv_mae,) = (
            errors.groupBy("fold").agg(avg("miss").alias("mae")).agg(avg("mae")).first()
        )
        least_important = min(features, key=forests.impurity_importance().get)
        forests.nodes.unpersist()
        steps.append(
            {
                "features": features,
                "dropped": least_important if len(features) > 1 else None,
                "cv_mae": cv_mae,
            }
        )
        features = [feature for feature in features if feature != least_important]

    scored = table.rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(steps, _ELIMINATION_STEP_SCHEMA)
    )
    # An unpartitioned window is safe here: there is only one row per feature.
    rank = F.row_number().over(
        Window.orderBy(asc_nulls_last("cv_mae"), size("features"))
    )
    return scored.select(
        size("features").alias("feature_count"), "*", (rank == 1).alias("is_chosen")
    )
