"""Tree hyperparameters for tests and a reference regression tree using exhaustive split search."""

import numpy as np

SINGLE_TREE_PARAMS = {
    "trees": 1,
    "max_depth": None,
    "min_split": 2,
    "min_leaf": 1,
    "feature_rule": "all",
    "feature_value": None,
    "bootstrap": False,
}
FOREST = SINGLE_TREE_PARAMS | {
    "trees": 30,
    "max_depth": 10,
    "feature_rule": "count",
    "feature_value": 2,
    "bootstrap": True,
}
BOOSTING = {
    "trees": 40,
    "max_depth": 3,
    "learning_rate": 0.2,
    "row_share": 0.7,
    "feature_share": 0.8,
}


def reference_tree_predictions(
    features, targets, max_depth, min_split=2, min_leaf=1, penalty=0.0
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its predictions for the training rows."""

    def score(mask: np.ndarray) -> float:
        return targets[mask].sum() ** 2 / (mask.sum() + penalty)

    splits = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    splits = [mask for mask in splits if min(mask.sum(), (~mask).sum()) >= min_leaf]
    best = max(splits, key=lambda mask: score(mask) + score(~mask), default=None)
    predictions = np.full(len(targets), targets.sum() / (len(targets) + penalty))
    if (
        max_depth
        and len(targets) >= min_split
        and splits
        and score(best) + score(~best) > score(best | ~best)
    ):
        for mask in (best, ~best):
            predictions[mask] = reference_tree_predictions(
                features[mask],
                targets[mask],
                max_depth - 1,
                min_split,
                min_leaf,
                penalty,
            )
    return predictions
