"""Column names, keys and status labels shared by all jobs."""

# The metered quantities in kWh: time-of-use tariffs, block tariffs, flat tariffs.
MEASURES = (
    "offpeak_kwh",
    "peak_kwh",
    "standard_kwh",
    "block1_kwh",
    "block2_kwh",
    "block3_kwh",
    "block4_kwh",
    "nontou_kwh",
)
TIME_OF_USE_MEASURES = MEASURES[:3]

# A pod is a point of delivery. The same pod under two customers is forecast separately for each.
POD_KEYS = ("customer_id", "pod_id")
POD_MONTH_KEYS = (*POD_KEYS, "month_start")
SERIES_KEYS = (*POD_KEYS, "measure_name")
REQUEST_POD_KEYS = ("request_id", *POD_KEYS)
REQUEST_SERIES_KEYS = (*REQUEST_POD_KEYS, "measure_name")
HORIZON_COLUMNS = ("horizon_start", "horizon_months")

MONTHS_PER_YEAR = 12
SEED = 42


class Method:
    """Forecast method names, in lowercase without spaces."""

    ARIMA = "arima"
    SARIMA = "sarima"
    FOREST = "randomforest"
    BOOSTING = "xgboost"

    ARIMA_FAMILY = (ARIMA, SARIMA)
    TREE_FAMILY = (FOREST, BOOSTING)
    ALL = ARIMA_FAMILY + TREE_FAMILY


class Status:
    """Status labels for a series, request or task. Error statuses are keys of the error catalog."""

    OK = "ok"
    BRIDGED = "bridged"
    ZERO = "zero"
    PASS = "pass"
    READY = "ready"
    RAN = "ran"

    CONSTANT = "InvalidSeries"
    TOO_SHORT = "SplitConfigurationError"
    STALE = "ForecastGapTooLarge"
    TOO_THIN = "InsufficientObservations"
    FIT_FAILED = "ModelFitFailure"
    NOT_CONVERGED = "ModelNotConverged"
    FLAT = "FlatForecast"

    NO_REQUEST = "EmptyConfigResult"
    NO_HISTORY = "EmptyQueryResult"
    UNKNOWN_METHOD = "UnknownMethod"
    NO_HORIZON = "EmptyHorizon"
    ZERO_FORECAST = "AllZeroForecast"
    ZERO_METRICS = "AllZeroMetrics"
    UNKNOWN_ERROR = "UnknownError"
