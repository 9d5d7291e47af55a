"""Command-line interface with a subcommand per batch or streaming job, and one for named queries."""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tassel.jobs import (
    dashboard,
    exports,
    full_run,
    live_report,
    load,
    register,
    reports,
    request_model,
    training,
    tuning,
)
from tassel.plans.graduation import CLASSIFIERS
from tassel.queries.catalog import all_queries
from tassel.runtime import build_session
from tassel.sources.sinks import write_table
from tassel.sources.tables import read_with_schema
from tassel.streaming import deliveries, forecasts, requests, schools

STUDENTS_OPTION = {
    "--students": {"dest": "students_path", "required": True, "help": "the register"}
}
TERMS_OPTION = {
    "--terms": {
        "dest": "terms_path",
        "required": True,
        "help": "a table of model terms",
    }
}
MODEL_OPTION = {
    "--model": {"dest": "model_path", "required": True, "help": "a saved model"}
}
MONTH_OPTION = {
    "--month": {
        "type": date.fromisoformat,
        "help": "log the delivery under this first day",
    }
}
INTERVAL_OPTION = {
    "--interval": {"help": "as in '30 seconds'; without it, catch up and stop"}
}
FORMAT_OPTION = {
    "--file-format": {"default": "parquet", "help": "parquet (the default) or text"}
}
TRAIN_CLASSIFIER_OPTION = {
    "--classifier": {"choices": list(CLASSIFIERS), "required": True}
}
EXPORT_CLASSIFIER_OPTION = {
    "--classifier": {"choices": list(training.MODEL_EXPORTERS), "default": "logistic"}
}

FILES_HELP = "student files, as text or as a Parquet table of lines"
REGISTER_HELP = "the Parquet table of students"
CHANGES_HELP = "a Parquet table of changes to the register"
REQUESTS_HELP = "a Parquet table of scoring requests"
FORECASTS_HELP = "a Parquet table of forecasts"


@dataclass(frozen=True)
class Command:
    """A CLI job that takes a Spark session, input and output paths, and job-specific options."""

    purpose: str
    run: Callable[..., object]
    reads: str
    options: Mapping[str, dict] = field(default_factory=dict)


def _wrap_register_job(
    job: Callable[[DataFrame, str], DataFrame],
) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
        return job(read_with_schema(spark, input_path, "students"), output_path)

    return run


COMMANDS = {
    "full-run": Command(
        "run or resume the whole analysis", full_run.run_full_analysis, FILES_HELP
    ),
    "load": Command(
        "write a typed table and quarantine bad lines",
        load.load_student_files,
        FILES_HELP,
    ),
    "load-text": Command(
        "load with each record's file and line", load.load_text_files, FILES_HELP
    ),
    "file-correlations": Command(
        "correlate each file's own numeric columns",
        reports.run_file_correlations,
        FILES_HELP,
    ),
    "reports": Command(
        "publish the descriptive reports", reports.run_descriptive_reports, FILES_HELP
    ),
    "dashboard": Command(
        "publish the chart tables", dashboard.run_dashboard_tables, FILES_HELP
    ),
    "train": Command(
        "train, save and test a graduation model",
        training.run_graduation_training,
        FILES_HELP,
        TRAIN_CLASSIFIER_OPTION,
    ),
    "train-softmax": Command(
        "train, save and test a model of all three outcomes",
        training.run_softmax_training,
        FILES_HELP,
    ),
    "export-model": Command(
        "train a model and export it for other systems",
        training.run_model_export,
        FILES_HELP,
        EXPORT_CLASSIFIER_OPTION,
    ),
    "export-json": Command(
        "export each student's chart data",
        _wrap_register_job(exports.export_students_json),
        REGISTER_HELP,
    ),
    "dropout-roster": Command(
        "list all dropouts by admission grade",
        _wrap_register_job(exports.write_dropout_roster),
        REGISTER_HELP,
    ),
    "split-examples": Command(
        "store training and test examples",
        _wrap_register_job(exports.write_example_split),
        REGISTER_HELP,
    ),
    "tune-logistic": Command(
        "cross-validate penalties and save the best model",
        tuning.run_logistic_tuning,
        REGISTER_HELP,
    ),
    "train-request-model": Command(
        "save a naive Bayes model for scoring",
        request_model.run_request_model_training,
        REGISTER_HELP,
    ),
    "score-requests": Command(
        "score requests with a saved model",
        request_model.run_request_scoring,
        REQUESTS_HELP,
        MODEL_OPTION,
    ),
    "score-outcomes": Command(
        "give requests three chances each",
        request_model.run_outcome_scoring,
        REQUESTS_HELP,
        MODEL_OPTION,
    ),
    "merge-changes": Command(
        "merge one delivery into the register",
        register.run_register_merge,
        CHANGES_HELP,
        STUDENTS_OPTION | MONTH_OPTION,
    ),
    "merge-months": Command(
        "merge and log a backlog month by month",
        register.run_monthly_merges,
        CHANGES_HELP,
        STUDENTS_OPTION,
    ),
    "refresh-report": Command(
        "update the dropout report",
        live_report.run_dropout_report_refresh,
        CHANGES_HELP,
        STUDENTS_OPTION,
    ),
    "stream-outcomes": Command(
        "load and publish outcome shares",
        deliveries.start_outcome_shares,
        FILES_HELP,
        INTERVAL_OPTION | FORMAT_OPTION,
    ),
    "stream-correlations": Command(
        "keep the heat map current",
        deliveries.start_correlations,
        FILES_HELP,
        INTERVAL_OPTION | FORMAT_OPTION,
    ),
    "stream-requests": Command(
        "answer each request once",
        requests.start_request_scoring,
        REQUESTS_HELP,
        TERMS_OPTION | INTERVAL_OPTION,
    ),
    "stream-forecasts": Command(
        "track daily accuracy",
        forecasts.start_daily_accuracy,
        FORECASTS_HELP,
        STUDENTS_OPTION | INTERVAL_OPTION,
    ),
    "stream-schools": Command(
        "track each school's outcomes",
        schools.start_school_outcomes,
        CHANGES_HELP,
        STUDENTS_OPTION | INTERVAL_OPTION,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and print a summary of its result."""
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tassel").setLevel(logging.INFO)
    _show(run(build_session(), **arguments))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, taking help text from ``COMMANDS`` and the query docstrings."""
    parser = argparse.ArgumentParser(
        "tassel", description="Explain and predict student outcomes."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, command in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        job_parser.add_argument(
            "--input", dest="input_path", required=True, help=command.reads
        )
        job_parser.add_argument(
            "--output", dest="output_path", required=True, help="the job's folder"
        )
        for flag, settings in command.options.items():
            job_parser.add_argument(flag, **settings)
        job_parser.set_defaults(run=command.run)

    query_parser = subparsers.add_parser(
        "query",
        help="run a named query on a folder of tables",
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in all_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="one from below"
    )
    query_parser.add_argument(
        "--tables", dest="data_dir", required=True, help="holds <table>.parquet"
    )
    query_parser.add_argument(
        "--output", dest="output_path", help="a folder to store the result in"
    )
    query_parser.set_defaults(run=run_query)
    return parser


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None
) -> DataFrame:
    """Run a named query on the tables in ``data_dir``, optionally writing the result."""
    result = all_queries()[name](spark, data_dir)
    return write_table(result, f"{output_path}/{name}") if output_path else result


def _show(result: object) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame():
            result.show(truncate=40)
        case load.Delivery(counts=metrics) | training.TrainingRun(summary=metrics):
            print(json.dumps(metrics, indent=2))
        case _:
            print(result)
