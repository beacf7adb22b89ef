"""The command line. Every command is one job; an error ends it with a non-zero exit code."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, count, lit

from metercast.names import MEASURES, MONTHS_PER_YEAR, Method
from metercast.operators.deep_forest import DeepForest
from metercast.operators.holidays import get_upcoming_holidays
from metercast.operators.pooled_models import parse_pooled_settings
from metercast.plans import request_runs, seasonal_runs
from metercast.plans.diagnostics_run import (
    explain_deep_forests,
    explain_pooled_forecasts,
    explain_series_forecasts,
)
from metercast.plans.forecast_run import ForecastRun, RunOptions, run_forecasts
from metercast.plans.ingest import ingest_exports, log_error_events
from metercast.plans.pooled_run import run_pooled_forecast
from metercast.plans.selection_run import select_features
from metercast.plans.tuning_run import SeriesTuning, best_params_table, tune_requests
from metercast.session import build_session
from metercast.sources.batches import BatchStore, JdbcBatchStore, ParquetBatchStore
from metercast.sources.exports import read_exports
from metercast.sources.model_store import ModelStore
from metercast.sources.schemas import TABLES
from metercast.sources.stores import Store, create_empty_df
from metercast.streaming.monitoring import (
    ErrorCountsStream,
    ForecastErrorsStream,
    TaskIntakeStream,
)
from metercast.streaming.readings import (
    MonthlyActualsStream,
    PodConflictsStream,
    SeriesHealthStream,
)

READING_STREAMS = {
    "monthly-actuals": MonthlyActualsStream,
    "pod-conflicts": PodConflictsStream,
    "series-health": SeriesHealthStream,
}
MONITORING_STREAMS = {
    "task-intake": TaskIntakeStream,
    "forecast-errors": ForecastErrorsStream,
    "error-counts": ErrorCountsStream,
}


def _create_batch_store(
    spark: SparkSession, location: str, args: Namespace
) -> BatchStore:
    if not location.startswith("jdbc:"):
        return ParquetBatchStore(spark, location)
    return JdbcBatchStore(
        spark,
        location,
        **(json.loads(args.jdbc_config.read_text()) if args.jdbc_config else {}),
    )


@contextmanager
def _open_stores(spark: SparkSession, args: Namespace) -> Iterator[tuple[Store, Store]]:
    """The source and the sink of a job. With a batch id, all that the job appends is committed at the end."""
    destination = _create_batch_store(spark, args.output, args)
    with (
        destination.batch(args.batch_id) if args.batch_id else nullcontext(destination)
    ) as sink:
        yield _create_batch_store(spark, args.input, args), sink


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(
        args.task_ids,
        args.methods,
        args.log_scale,
        args.bridge_gaps,
        args.error_log,
        args.resume,
    )


def _run_tasks(
    spark: SparkSession, args: Namespace, job: Callable[..., ForecastRun], *more: object
) -> None:
    with _open_stores(spark, args) as stores:
        run = job(*stores, _build_run_options(args), *more)
    outcomes = (
        run.task_report().groupBy("outcome", "published").agg(count("*").alias("tasks"))
    )
    outcomes.orderBy("outcome", "published").show()


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Run tasks with the method that their request names."""
    by_measure = (
        best_params_table(spark, args.best_params) if args.best_params else None
    )
    tuned = (
        SeriesTuning(spark, args.series_tuning).best_params
        if args.series_tuning
        else by_measure
    )
    _run_tasks(spark, args, run_forecasts, tuned.read() if tuned else None)


def forecast_selected(spark: SparkSession, args: Namespace) -> None:
    """Run tasks on the billing lines of the customers and measures that their request selects."""
    _run_tasks(spark, args, request_runs.run_selected_forecasts)


def forecast_pooled(spark: SparkSession, args: Namespace) -> None:
    """Run tree tasks with one model per request and measure."""
    _run_tasks(spark, args, request_runs.run_pooled_requests)


def forecast_intervals(spark: SparkSession, args: Namespace) -> None:
    """Run tasks of the ARIMA family, and write 95 percent prediction intervals too."""
    _run_tasks(spark, args, request_runs.run_interval_forecasts)


def forecast_arimax(spark: SparkSession, args: Namespace) -> None:
    """Run tasks of the ARIMA family with the calendar, holidays and up to five earlier years as regressors."""
    _run_tasks(spark, args, request_runs.run_arimax_forecasts)


def scorecard(spark: SparkSession, args: Namespace) -> None:
    """Score the tasks' models on three months that they never saw, without publishing anything."""
    with _open_stores(spark, args) as stores:
        request_runs.score_on_hold_out(*stores, _build_run_options(args))


def pooled(spark: SparkSession, args: Namespace) -> None:
    """Forecast all billed pods with one shared model per measure."""
    settings = parse_pooled_settings(spark, args.method, args.parameters)
    saved_models = ModelStore(spark, args.models) if args.models else None
    with _open_stores(spark, args) as (source, sink):
        run_pooled_forecast(
            source.read("actual_data"),
            sink,
            settings,
            args.months,
            args.start,
            saved_models,
        )


def explain_pooled(spark: SparkSession, args: Namespace) -> None:
    """Explain the models of the command pooled: contributions, importances and response curves."""
    settings = parse_pooled_settings(spark, args.method, args.parameters)
    saved_models = ModelStore(spark, args.models) if args.models else None
    with _open_stores(spark, args) as (source, sink):
        explain_pooled_forecasts(
            source.read("actual_data"),
            sink,
            [settings],
            args.months,
            args.start,
            saved_models,
        )


def explain_deep(spark: SparkSession, args: Namespace) -> None:
    """Explain pooled forests too large for explain-pooled: importances and response curves, but no contributions."""
    settings = parse_pooled_settings(spark, Method.FOREST, args.parameters)
    if not isinstance(settings, DeepForest):
        raise SystemExit(
            "A forest with these settings is grown in one piece; use explain-pooled."
        )
    saved = ModelStore(spark, args.models) if args.models else None
    with _open_stores(spark, args) as (source, sink):
        explain_deep_forests(
            source.read("actual_data"),
            sink,
            settings,
            args.months,
            args.start,
            saved,
            args.shuffles,
        )


def explain_series(spark: SparkSession, args: Namespace) -> None:
    """Explain the model of every series of the tree tasks."""
    with _open_stores(spark, args) as stores:
        explain_series_forecasts(*stores, RunOptions(args.task_ids))


def select(spark: SparkSession, args: Namespace) -> None:
    """Choose the features of the pooled models by cross-validation, and save the models fitted on them."""
    parameters = {
        Method.FOREST: args.forest_parameters,
        Method.BOOSTING: args.boosting_parameters,
    }
    with _open_stores(spark, args) as (source, sink):
        rounds = select_features(
            source.read("actual_data"), sink, args.methods, args.measures, parameters
        )
    chosen = rounds.filter("is_chosen").groupBy(
        "method", "measure_name", "feature_count"
    )
    chosen.agg(avg("mae").alias("mae")).orderBy("method", "measure_name").show()


def repeat(spark: SparkSession, args: Namespace) -> None:
    """Forecast and score all billed pods by repeating last year."""
    with _open_stores(spark, args) as stores:
        seasonal_runs.forecast_all_pods(*stores, args.months)
        seasonal_runs.score_all_pods(*stores, args.months)


def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the tuning grids and save the best settings."""
    tune_requests(
        _create_batch_store(spark, args.input, args),
        best_params_table(spark, args.best_params),
        args.method,
    )


def tune_series(spark: SparkSession, args: Namespace) -> None:
    """Try the tuning grids on each series' last quarters, and save its scores and best settings."""
    SeriesTuning(spark, args.series_tuning).run(
        _create_batch_store(spark, args.input, args), args.request_ids, args.folds
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Type exported CSV readings and set unusable rows aside."""
    exports = read_exports(spark, args.exports, multi_line=not args.single_line)
    rows = ingest_exports(exports, _create_batch_store(spark, args.output, args))
    rows.groupBy("outcome").count().orderBy("outcome").show()


def errors(spark: SparkSession, args: Namespace) -> None:
    """Turn raw error events into a described error log."""
    with _open_stores(spark, args) as stores:
        log_error_events(*stores)


def holidays(spark: SparkSession, args: Namespace) -> None:
    """Print the coming public holidays as a JSON list."""
    table = "extra_holidays"
    one_off_days = (
        _create_batch_store(spark, args.input, args).read(table)
        if args.input
        else create_empty_df(spark, TABLES[table])
    )
    day = spark.range(1).select(lit(args.as_of).alias("as_of"))
    print(get_upcoming_holidays(day, one_off_days, args.months).first().holidays_json)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as Parquet files arrive."""
    if args.job in READING_STREAMS:
        job = READING_STREAMS[args.job](spark, args.inbox, args.folder)
    elif args.input:
        job = MONITORING_STREAMS[args.job](
            spark, args.inbox, args.folder, _create_batch_store(spark, args.input, args)
        )
    else:
        raise SystemExit(f"The stream {args.job} needs --input for its static tables")
    job.start(args.interval).awaitTermination()


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="metercast", description="Monthly electricity forecasts on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], **stores: bool
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for name, required in stores.items():
            own.add_argument(
                f"--{name}",
                required=required,
                help="a folder of Parquet tables, or a jdbc: URL",
            )
        own.add_argument(
            "--jdbc-config",
            type=Path,
            help="a JSON file with the options and queries for a database",
        )
        if len(stores) == 2:
            own.add_argument(
                "--batch-id",
                help="write all tables in one commit; a batch is never written twice",
            )
        return own

    months = {
        "type": _positive,
        "default": MONTHS_PER_YEAR,
        "help": "how many months to look ahead (default: 12)",
    }

    for run in (
        forecast,
        forecast_selected,
        forecast_pooled,
        forecast_intervals,
        forecast_arimax,
        scorecard,
    ):
        own = command(run, input=True, output=True)
        own.add_argument(
            "--task-ids", type=int, nargs="+", help="the tasks to run (default: all)"
        )
        own.add_argument(
            "--methods",
            choices=Method.ALL,
            nargs="+",
            default=Method.ALL,
            help="skip other methods",
        )
        own.add_argument(
            "--log-scale",
            action="store_true",
            help="fit the ARIMA family to logarithms",
        )
        own.add_argument(
            "--bridge-gaps",
            action="store_true",
            help="let ARIMA forecast series that ended early",
        )
        own.add_argument(
            "--error-log",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="write run_errors",
        )
        own.add_argument(
            "--resume",
            action="store_true",
            help="complete a run that stopped, without doubling rows",
        )
        if run is forecast:
            tuned = own.add_mutually_exclusive_group()
            tuned.add_argument(
                "--best-params",
                help="use what tune has saved in this folder, where there is any",
            )
            tuned.add_argument(
                "--series-tuning", help="use what tune-series has saved in this folder"
            )

    for run in (pooled, explain_pooled, explain_deep):
        own = command(run, input=True, output=True)
        if run is explain_deep:
            own.add_argument(
                "--shuffles",
                type=_positive,
                default=1,
                help="shuffles of each feature (default: 1)",
            )
        else:
            own.add_argument("--method", choices=Method.TREE_FAMILY, required=True)
        own.add_argument(
            "--parameters",
            help="settings as a request gives them, such as (50,10,2,1,3,true)",
        )
        own.add_argument(
            "--start",
            type=date.fromisoformat,
            help="the horizon's start (default: after the last month)",
        )
        own.add_argument("--months", **months)
        own.add_argument(
            "--models", help="a folder in which models are saved and looked for"
        )

    own = command(explain_series, input=True, output=True)
    own.add_argument(
        "--task-ids", type=int, nargs="+", help="the tasks to explain (default: all)"
    )

    own = command(select, input=True, output=True)
    own.add_argument(
        "--methods", choices=Method.TREE_FAMILY, nargs="+", default=Method.TREE_FAMILY
    )
    own.add_argument("--measures", choices=MEASURES, nargs="+", default=MEASURES)
    own.add_argument(
        "--forest-parameters",
        help="as a request gives them (default: (50,10,2,1,3,true))",
    )
    own.add_argument(
        "--boosting-parameters",
        help="as a request gives them (default: (5,2,0.3,0.3,0.8))",
    )

    command(repeat, input=True, output=True).add_argument("--months", **months)

    own = command(tune, input=True)
    own.add_argument("--method", choices=Method.TREE_FAMILY, required=True)
    own.add_argument(
        "--best-params", required=True, help="the folder of the table of best settings"
    )

    own = command(tune_series, input=True)
    own.add_argument(
        "--series-tuning",
        required=True,
        help="the folder for fold scores, mean scores and settings",
    )
    own.add_argument(
        "--request-ids",
        type=int,
        nargs="+",
        help="the requests to tune (default: all with a grid)",
    )
    own.add_argument(
        "--folds",
        type=_positive,
        default=3,
        help="how many quarters to score (default: 3)",
    )

    own = command(ingest, output=True)
    own.add_argument("--exports", required=True, help="a CSV file or a folder of them")
    own.add_argument(
        "--single-line",
        action="store_true",
        help="no value spans lines, so large files can be split",
    )

    command(errors, input=True, output=True)

    own = command(holidays, input=False)
    own.add_argument(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="the first day, as yyyy-mm-dd",
    )
    own.add_argument("--months", **months)

    own = command(stream, input=False)
    own.add_argument("job", choices=[*READING_STREAMS, *MONITORING_STREAMS])
    own.add_argument("--inbox", required=True, help="the folder in which files arrive")
    own.add_argument(
        "--folder",
        required=True,
        help="the folder for the table and the saved progress",
    )
    own.add_argument(
        "--interval",
        help="how often to look, such as '5 minutes' (default: catch up once and stop)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
