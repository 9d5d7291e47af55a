"""Jobs that write the six descriptive reports as JSON."""

from collections import ChainMap
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.jobs.load import load_student_files
from tassel.plans import reports
from tassel.plans.file_correlations import infer_file_schemas, file_correlations
from tassel.runtime import run_concurrently
from tassel.sources.delimited import read_student_lines, stable_file_blocks
from tassel.sources.sinks import write_json

STACKED_TYPES = {
    "group_value": "double",
    "name1": "string",
    "name2": "string",
    "amount": "double",
}
# Each report's source columns, mapped by position to the STACKED_TYPES columns.
REPORTS = {
    "previous_grade": ("previous_grade", None, None, "count"),
    "gender": ("gender", "target", None, "count"),
    "correlation": (None, "feature1", "feature2", "correlation"),
    "sem1_grade": ("sem1_grade", None, None, "count"),
    "marital_status": ("marital_status", "target", None, "count"),
    "admission_vs_sem1": ("admission_grade", "target", None, "sem1_grade"),
}


def run_descriptive_reports(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Load student files, write the reports under ``reports``, and return their union."""
    delivery = load_student_files(spark, input_path, output_path)
    return stack_reports(publish_reports(delivery.records, f"{output_path}/reports"))


def run_file_correlations(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write each file's inferred schema (``columns``) and its numeric ``correlations``."""
    with stable_file_blocks(spark, input_path):
        lines = read_student_lines(spark, input_path)
        file_schemas = write_json(infer_file_schemas(lines), f"{output_path}/columns")
        return write_json(
            file_correlations(lines, file_schemas), f"{output_path}/correlations"
        )


def publish_reports(students: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write each report to ``<path>/<name>`` and return the written reports by name."""
    spark = students.sparkSession

    def write_reports(report_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        write_tasks = [
            partial(write_json, df, f"{path}/{name}") for name, df in report_dfs.items()
        ]
        return dict(zip(report_dfs, run_concurrently(spark, write_tasks)))

    report_tasks = [
        lambda: write_reports(reports.count_reports(students)),
        lambda: write_reports({"correlation": reports.feature_correlations(students)}),
        lambda: write_reports(
            {"admission_vs_sem1": reports.admission_vs_sem1_grade(students)}
        ),
    ]
    written_reports = ChainMap(*run_concurrently(spark, report_tasks))
    return {name: written_reports[name] for name in REPORTS}


def stack_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into ``report`` plus the STACKED_TYPES columns, null where unmapped."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        columns = [
            (F.col(source_col) if source_col else F.lit(None))
            .cast(dtype)
            .alias(target_col)
            for source_col, (target_col, dtype) in zip(
                REPORTS[name], STACKED_TYPES.items()
            )
        ]
        return df.select(F.lit(name).alias("report"), *columns)

    return reduce(
        DataFrame.union, [align_schema(name, df) for name, df in report_dfs.items()]
    )
