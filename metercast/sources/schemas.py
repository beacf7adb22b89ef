"""Schemas for all tables that the jobs read or append to."""

from metercast.names import MEASURES

Schema = dict[str, str]

POD_IDS: Schema = {"customer_id": "string", "pod_id": "string"}
REQUEST_POD_IDS: Schema = {"request_id": "bigint", **POD_IDS}
PARAMETER_LIST = "array<struct<param_name:string,param_value:string>>"
MODEL_IDS: Schema = {"method": "string", "measure_name": "string"}
NODES = (
    "array<struct<is_root:boolean,left_child:int,feature_index:int,"
    "threshold:double,value:double,weight:double,gain:double>>"
)


def measure_schema(data_type: str) -> Schema:
    """Return a schema with one ``data_type`` column per measure."""
    return dict.fromkeys(MEASURES, data_type)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


_BILLED_MEASURES = measure_schema("decimal(14,2)")
_READING: Schema = {
    "reporting_month": "date",
    **POD_IDS,
    "tariff_id": "string",
    **_BILLED_MEASURES,
}
_READING_TEXT: Schema = dict.fromkeys(_READING, "string")
_POD_FORECAST: Schema = {**POD_IDS, "month_start": "date", **measure_schema("double")}
_POD_METRICS: Schema = {
    **POD_IDS,
    "model_name": "string",
    **{
        f"{metric}_{suffix}": "double"
        for suffix in ("avg", *MEASURES)
        for metric in ("rmse", "r2")
    },
}
_ARCHIVED_FORECAST: Schema = {
    **REQUEST_POD_IDS,
    "reporting_month": "date",
    **_BILLED_MEASURES,
    "written_at": "timestamp_ntz",
}
_ERROR_CONTEXT: Schema = {
    "task_id": "bigint",
    **REQUEST_POD_IDS,
    "measure_name": "string",
    "error_type": "string",
}
_ERROR_DETAILS: Schema = dict.fromkeys(
    ("error_code", "severity", "component", "message"), "string"
)
_SERIES: Schema = {**REQUEST_POD_IDS, "measure_name": "string"}
_POOLED_ROW: Schema = {**MODEL_IDS, **POD_IDS, "month_start": "date"}
_MODEL: Schema = {"feature_names": "array<string>", "nodes": NODES}
_SHAPLEY: Schema = {
    "prediction": "double",
    "base_value": "double",
    "contributions": "array<double>",
}
_IMPORTANCES = {
    "impurity": "double",
    "permutation": "double",
    "importance_rank": "int",
    "mean_abs_shap": "double",
}
_CURVE: Schema = {"grid": "array<double>", "curve": "array<double>"}

INPUT_TABLES: dict[str, Schema] = {
    "actual_data": {**_READING, "loaded_at": "timestamp_ntz"},
    "predictive_input": {"row_seq": "bigint", "request_id": "bigint", **_READING},
    "reading_exports": {"unnamed_0": "bigint", **_READING_TEXT},
    "forecast_requests": {
        "request_id": "bigint",
        "method_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "model_parameters": "string",
        "region_name": "string",
        "request_status": "string",
        "customer_json": "string",
        "var_json": "string",
    },
    "forecast_tasks": {
        "task_id": "bigint",
        "request_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    "forecast_methods": {"method_id": "bigint", "method_name": "string"},
    "tuning_grids": {
        "request_id": "bigint",
        **dict.fromkeys(
            ("n_estimators", "max_depth", "min_samples_split", "min_samples_leaf"),
            "array<int>",
        ),
        **dict.fromkeys(
            ("learning_rate", "subsample", "colsample_bytree"), "array<double>"
        ),
    },
    "forecast_archive": _ARCHIVED_FORECAST,
    "fold_scores": {
        **REQUEST_POD_IDS,
        "measure_name": "string",
        "fold_no": "int",
        "best_params": PARAMETER_LIST,
        **dict.fromkeys(("mae", "rmse", "r2"), "double"),
    },
    "error_events": {
        "error_id": "bigint",
        "task_id": "bigint",
        "raised_at": "timestamp_ntz",
        "error_type": "string",
        "error_context": "array<struct<field_name:string,field_value:string>>",
        "traceback": "string",
    },
    "error_catalog": dict.fromkeys(
        ("error_type", "error_code", "message_template", "severity", "component"),
        "string",
    ),
    "extra_holidays": {"holiday_date": "date", "holiday_reason": "string"},
}

OUTPUT_TABLES: dict[str, Schema] = {
    "forecasts": {"request_id": "bigint", **_POD_FORECAST},
    "metrics": {"task_id": "bigint", "request_id": "bigint", **_POD_METRICS},
    "finished_requests": {"request_id": "bigint", "published": "boolean"},
    "run_errors": {**_ERROR_CONTEXT, **_ERROR_DETAILS},
    "forecast_intervals": {
        **REQUEST_POD_IDS,
        "measure_name": "string",
        "month_start": "date",
        **dict.fromkeys(("forecast", "std_error", "lower_kwh", "upper_kwh"), "double"),
    },
    "holdout_scorecard": {
        "task_id": "bigint",
        **REQUEST_POD_IDS,
        "method": "string",
        **{
            f"{metric}_{measure}{variant}": "double"
            for measure in MEASURES
            for metric in ("mae", "rmse", "r2")
            for variant in ("", "_baseline")
        },
    },
    "pod_forecasts": _POD_FORECAST,
    "pod_metrics": _POD_METRICS,
    "rejections": _ERROR_CONTEXT,
    "published_forecasts": _ARCHIVED_FORECAST,
    "published_metrics": {"request_id": "bigint", **_POD_METRICS},
    "error_log": {
        "error_id": "bigint",
        "task_id": "bigint",
        "error_type": "string",
        "known": "boolean",
        **_ERROR_DETAILS,
        "traceback": "string",
    },
    "accepted_readings": {
        "export_row": "bigint",
        "month_start": "date",
        **POD_IDS,
        "tariff_id": "string",
        **measure_schema("double"),
        "bad_values": "int",
    },
    "quarantined_readings": {
        "export_row": "bigint",
        **_READING_TEXT,
        "outcome": "string",
    },
    "mean_contributions": {"feature": "string", "mean_absolute_contribution": "double"},
    "individual_curves": {
        **POD_IDS,
        "month_start": "date",
        "feature": "string",
        "point_no": "int",
        "grid_value": "double",
        "prediction": "double",
    },
    "pooled_models": MODEL_IDS | _MODEL,
    "pooled_contributions": {**_POOLED_ROW, "actual": "double", **_SHAPLEY},
    "pooled_importances": {
        **MODEL_IDS,
        "feature": "string",
        "feature_no": "int",
        **_IMPORTANCES,
    },
    "pooled_dependence": {
        **MODEL_IDS,
        "feature": "string",
        "point_no": "int",
        "grid_value": "double",
        "mean_prediction": "double",
    },
    "pooled_row_curves": {**_POOLED_ROW, "feature": "string", **_CURVE},
    "series_models": {**_SERIES, "method": "string", **_MODEL},
    "series_importances": {
        **_SERIES,
        "feature": "string",
        "method": "string",
        "feature_no": "int",
        "train_rows": "int",
        **_IMPORTANCES,
        **_CURVE,
    },
    "series_contributions": {
        **_SERIES,
        "month_start": "date",
        "deseasoned": "double",
        **_SHAPLEY,
    },
    "series_row_curves": {
        **_SERIES,
        "month_start": "date",
        "feature": "string",
        "curve": "array<double>",
    },
    "selection_rounds": {
        **MODEL_IDS,
        "fold_no": "int",
        "feature_count": "int",
        "fold_rows": "bigint",
        "features": "array<string>",
        "fill_values": "array<double>",
        "importances": "array<double>",
        "mae": "double",
        "is_chosen": "boolean",
    },
    "selected_models": {**MODEL_IDS, "fill_values": "array<double>", **_MODEL},
}

TABLES = INPUT_TABLES | OUTPUT_TABLES
