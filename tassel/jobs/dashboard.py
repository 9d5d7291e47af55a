"""Publish the tables for the dashboard's thirteen charts as JSON."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tassel.jobs.load import load_student_files
from tassel.operators.tables import sort_by
from tassel.plans.charts import count_charts, outcome_charts
from tassel.runtime import run_concurrently
from tassel.sources.sinks import write_json


@dataclass(frozen=True)
class Chart:
    """Metadata for a chart table. The table's first column is the chart's category axis."""

    name: str
    headline: str
    size: str = "total_count"


# Charts keyed by their position on the dashboard.
CHARTS = {
    1: Chart("outcome_distribution", "percentage", size="count"),
    2: Chart("dropout_by_admission_grade", "dropout_rate"),
    3: Chart("semester_grades_by_outcome", "median"),
    4: Chart("dropout_by_scholarship", "dropout_rate"),
    5: Chart("dropout_by_age", "dropout_rate"),
    6: Chart("dropout_by_mother_qualification", "dropout_rate"),
    7: Chart("dropout_by_father_qualification", "dropout_rate"),
    8: Chart("outcome_by_mother_occupation", "dropout_rate"),
    9: Chart("outcome_by_father_occupation", "dropout_rate"),
    10: Chart("average_grade_by_units", "average_grade"),
    11: Chart("unemployment_by_outcome", "median"),
    12: Chart("inflation_by_outcome", "median"),
    13: Chart("gdp_by_outcome", "median"),
}


def run_dashboard_tables(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Load student files, publish chart tables under ``charts``, and return the headline metrics."""
    delivery = load_student_files(spark, input_path, output_path)
    return build_headline_metrics(
        publish_charts(delivery.records, f"{output_path}/charts")
    )


def publish_charts(students: DataFrame, path: str) -> dict[int, DataFrame]:
    """Write and return the chart tables, sorted by key, in directories like ``05_dropout_by_age``."""
    spark = students.sparkSession
    chart_numbers = {chart.name: number for number, chart in CHARTS.items()}

    def write_chart(name: str, table: DataFrame) -> tuple[int, DataFrame]:
        sort_keys = [
            key for key in (table.columns[0], "measure") if key in table.columns
        ]
        return chart_numbers[name], write_json(
            sort_by(table, sort_keys), f"{path}/{chart_numbers[name]:02d}_{name}"
        )

    def publish_group(
        build_charts: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> list[tuple]:
        return run_concurrently(
            spark,
            [partial(write_chart, *chart) for chart in build_charts(students).items()],
        )

    results = run_concurrently(
        spark,
        [partial(publish_group, builder) for builder in (outcome_charts, count_charts)],
    )
    return dict(sorted(chain.from_iterable(results)))


def build_headline_metrics(tables: Mapping[int, DataFrame]) -> DataFrame:
    """Return each chart's headline metric and student count per measure and category."""

    def select_metrics(number: int, table: DataFrame) -> DataFrame:
        chart = CHARTS[number]
        measure_expr = (
            "measure" if "measure" in table.columns else f"'{chart.headline}'"
        )
        return table.selectExpr(
            f"{number} AS chart",
            f"{measure_expr} AS measure",
            f"string({table.columns[0]}) AS category",
            f"{chart.size} AS students",
            f"{chart.headline} AS headline",
        )

    return reduce(
        DataFrame.union,
        [select_metrics(number, table) for number, table in tables.items()],
    )
