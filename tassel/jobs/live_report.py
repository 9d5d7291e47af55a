"""Outcome reports updated incrementally from the change log, without recounting unchanged students."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.functions.numbers import percent
from tassel.jobs.states import CONSOLIDATE_EVERY, VersionedStateTable
from tassel.operators.summaries import pivot_outcomes
from tassel.plans.changes import states_from_changes, states_from_register
from tassel.plans.charts import admission_grade_bin
from tassel.schema import OUTCOMES
from tassel.sources.sinks import write_table
from tassel.sources.tables import read_with_schema

COUNT_COLUMNS = ("total_count", *[outcome.lower() for outcome in OUTCOMES])


class LiveOutcomeReport:
    """A versioned report of outcome counts and dropout rate, grouped by ``key``.

    ``students`` is read once to build version 0, which stores each student's key and outcome
    alongside the ``report``. A refresh looks up the stored state of changed students, decrements
    their old group and increments their new one. Stale or duplicate changes have no effect, so
    deliveries can be replayed or applied out of order.
    """

    def __init__(
        self,
        students: DataFrame,
        key: Column,
        location: str,
        consolidate_every: int = CONSOLIDATE_EVERY,
    ):
        self._spark = students.sparkSession
        self._columns = [key, "target"]
        self._registered = states_from_register(students, self._columns)
        (self._key,) = students.select(key).columns
        self._first_report = _with_dropout_rate(
            pivot_outcomes(students, [key], "target", OUTCOMES)
        )
        self._states = VersionedStateTable(
            self._spark, location, consolidate_every=consolidate_every
        )

    def create_if_absent(self) -> None:
        """Write the initial state and report from the register if no version exists."""
        if self._states.versions.latest() is None:
            self._states.create(
                self._registered, partial(_write_report, self._first_report)
            )

    def refresh(self, changes: DataFrame) -> None:
        """Incrementally update the report with a batch of changes."""
        comparison_df = self._states.compare(
            states_from_changes(changes, self._columns)
        )
        counts = (
            self.read()
            .select(self._key, *COUNT_COLUMNS)
            .union(self._moves(comparison_df, "before", -1))
            .union(self._moves(comparison_df, "after", 1))
            .groupBy(self._key)
            .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
        )
        report = _with_dropout_rate(counts.where(F.col("total_count") > 0))
        self._states.merge(comparison_df, partial(_write_report, report))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the report, defaulting to the latest. Empty groups are omitted."""
        versions = self._states.versions
        folder = versions.path(versions.current() if version is None else version)
        return self._spark.read.schema(self._first_report.schema).parquet(
            f"{folder}/report"
        )

    def _moves(
        self, comparison_df: DataFrame, state_column: str, sign: int
    ) -> DataFrame:
        """Return the key and signed ``COUNT_COLUMNS`` deltas for each change's before or after state."""
        states = (
            comparison_df.where("is_newer").select(f"{state_column}.*").where("present")
        )
        outcome_deltas = [
            F.when(F.col("target") == name, sign).otherwise(0) for name in OUTCOMES
        ]
        return states.select(self._key, F.lit(sign), *outcome_deltas)


def run_dropout_report_refresh(
    spark: SparkSession, input_path: str, output_path: str, students_path: str
) -> DataFrame:
    """Refresh the admission grade report with the changes at ``input_path``.

    Returns each grade's updated counts alongside the baseline from the register at
    ``students_path``. A grade with no remaining students keeps its row, with a null rate.
    """
    students = read_with_schema(spark, students_path, "students")
    report = LiveOutcomeReport(
        students, admission_grade_bin(), f"{output_path}/dropout_report"
    )
    report.create_if_absent()
    report.refresh(read_with_schema(spark, input_path, "student_changes"))

    before_df = report.read(0).selectExpr(
        "grade_bin", "total_count AS total_before", "dropout AS dropout_before"
    )
    after_df = report.read().selectExpr(
        "grade_bin", "total_count", "dropout AS dropout_count"
    )
    combined_df = before_df.unionByName(after_df, allowMissingColumns=True)
    return (
        combined_df.groupBy("grade_bin")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in combined_df.columns[1:]
            ]
        )
        .withColumn("dropout_rate", percent("dropout_count", "total_count"))
    )


def _with_dropout_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("dropout_rate", percent("dropout", "total_count"))


def _write_report(report: DataFrame, folder: str) -> None:
    write_table(report, f"{folder}/report")
