"""Seasonal component extraction by robust STL (Cleveland et al., 1990), vectorized over series of equal length."""

import numpy as np

PERIOD = 12
SEASONAL_SPAN = 7
TREND_SPAN = 23
LOW_PASS_SPAN = 13
INNER_PASSES, ROBUST_PASSES = 2, 15


def _tricube_weights(
    length: int, span: int, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tricube weights of all points for each target, and their offsets as fractions of the full range."""
    offsets = np.arange(length)[:, None] - targets
    first = np.clip(targets - span // 2, 0, max(length - span, 0))
    last = np.minimum(first + span, length) - 1
    radius = np.maximum(targets - first, last - targets) + max(span - length, 0) // 2
    return np.clip(1 - np.abs(offsets / radius) ** 3, 0, None) ** 3, offsets / (
        length - 1
    )


def _rowwise_matmul(series: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``series @ matrix`` row by row, so that floating-point rounding does not depend on the batch."""
    return (series[:, None, :] @ matrix)[:, 0]


class _Loess:
    """A locally linear smoother. A target whose neighbours all have weight 0 falls back to its ``nearest`` value."""

    def __init__(self, weights: np.ndarray, offsets: np.ndarray, nearest: np.ndarray):
        self.moments = [weights, weights * offsets, weights * offsets**2]
        self.nearest = nearest

    @classmethod
    def over_time(cls, length: int, span: int) -> "_Loess":
        return cls(
            *_tricube_weights(length, span, np.arange(length)), np.arange(length)
        )

    @classmethod
    def over_same_month(cls, length: int) -> "_Loess":
        """Build a smoother for each calendar month's cycle-subseries, extrapolating one year at both ends."""
        weights, offsets = np.zeros((2, length, length + 2 * PERIOD))
        nearest = np.zeros(length + 2 * PERIOD, dtype=int)
        for month in range(PERIOD):
            n_years = len(range(month, length, PERIOD))
            subseries = np.s_[month::PERIOD]
            targets = np.arange(-1, n_years + 1)
            weights[subseries, subseries], offsets[subseries, subseries] = (
                _tricube_weights(n_years, SEASONAL_SPAN, targets)
            )
            nearest[subseries] = month + PERIOD * np.clip(targets, 0, n_years - 1)
        return cls(weights, offsets, nearest)

    def trusting(self, robust_weights: np.ndarray):
        """Return the smoothing function for the given per-point robustness weights."""
        total, first_moment, second_moment = (
            _rowwise_matmul(robust_weights, moment) for moment in self.moments
        )
        has_no_weight = total <= 0
        total[has_no_weight] = 1
        mean_offset = first_moment / total
        variance = second_moment / total - mean_offset**2
        slope_coef = (
            np.where(variance > 1e-6, mean_offset / np.maximum(variance, 1e-6), 0)
            / total
        )
        level_coef = 1 / total + slope_coef * mean_offset

        def smooth(values: np.ndarray) -> np.ndarray:
            weighted = robust_weights * values
            fit = level_coef * _rowwise_matmul(
                weighted, self.moments[0]
            ) - slope_coef * _rowwise_matmul(weighted, self.moments[1])
            return np.where(has_no_weight, values[:, self.nearest], fit)

        return smooth


def _high_pass_matrix(length: int) -> np.ndarray:
    """Build the matrix that detrends an extended seasonal cycle."""
    low_pass = np.eye(length + 2 * PERIOD)
    cycle = low_pass[:, PERIOD:-PERIOD]
    for window_size in (PERIOD, PERIOD, 3):
        low_pass = np.lib.stride_tricks.sliding_window_view(
            low_pass, window_size, axis=1
        ).mean(axis=2)
    return cycle - _Loess.over_time(length, LOW_PASS_SPAN).trusting(
        np.ones((1, length))
    )(low_pass)


def _robustness_weights(residuals: np.ndarray, tolerance: np.ndarray) -> np.ndarray:
    """Return bisquare weights. Residuals within the floating-point ``tolerance`` never count as outliers."""
    abs_residuals = np.abs(residuals)
    ratio = abs_residuals / np.maximum(
        6 * np.median(abs_residuals, axis=1, keepdims=True), tolerance
    )
    return np.where(ratio < 0.999, (1 - ratio**2) ** 2, 0.0)


def seasonal_component(values: np.ndarray) -> np.ndarray:
    """Return the yearly seasonal component of each row of ``values``, which must span at least two years."""
    length = values.shape[1]
    cycle_loess = _Loess.over_same_month(length)
    trend_loess = _Loess.over_time(length, TREND_SPAN)
    high_pass = _high_pass_matrix(length)
    tolerance = 1e-9 * (1 + np.abs(values).max(axis=1, keepdims=True))

    trend = np.zeros_like(values)
    robust_weights = np.ones_like(values)
    for _ in range(1 + ROBUST_PASSES):
        smooth_cycle = cycle_loess.trusting(robust_weights)
        smooth_trend = trend_loess.trusting(robust_weights)
        for _ in range(INNER_PASSES):
            seasonal = _rowwise_matmul(smooth_cycle(values - trend), high_pass)
            trend = smooth_trend(values - seasonal)
        robust_weights = _robustness_weights(values - seasonal - trend, tolerance)
    return seasonal
