"""Descriptive reports on the student population, for exploration before modeling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.functions.numbers import finite_or_null
from tassel.operators.correlation import correlation_pairs
from tassel.operators.partitioning import materialize_summary
from tassel.operators.summaries import cross_counts, value_counts
from tassel.operators.tables import select_columns, sort_by, stack_columns


def previous_grade_distribution(students: DataFrame) -> DataFrame:
    """Count students by the exact grade of their previous qualification."""
    return _grade_distribution(students, "previous_grade")


def sem1_grade_distribution(students: DataFrame) -> DataFrame:
    """Count students by exact first-semester grade."""
    return _grade_distribution(students, "sem1_grade")


def outcome_by_gender(students: DataFrame) -> DataFrame:
    """Count students by gender code and outcome."""
    return _outcome_counts(students, "gender")


def outcome_by_marital_status(students: DataFrame) -> DataFrame:
    """Count students by marital status code and outcome."""
    return _outcome_counts(students, "marital_status")


def feature_correlations(students: DataFrame) -> DataFrame:
    """Compute pairwise correlations of all numeric columns, treating missing values as zero."""
    return correlation_pairs(students)


def admission_vs_sem1_grade(students: DataFrame) -> DataFrame:
    """Return one point per student for the admission vs. first-semester grade scatter plot."""
    return select_columns(students, ["admission_grade", "sem1_grade", "target"])


def count_reports(students: DataFrame) -> dict[str, DataFrame]:
    """Compute both grade distributions and both outcome counts in one scan, keyed by column."""
    extra_keys = {"previous_grade": [], "sem1_grade": []}
    extra_keys |= {"gender": ["target"], "marital_status": ["target"]}
    stacked = stack_columns(
        students, [finite_or_null(key).cast("double") for key in extra_keys], ["target"]
    )
    needs_target = F.col("column_no").isin(
        [index for index, cols in enumerate(extra_keys.values()) if cols]
    )
    target = F.when(needs_target, F.col("target")).alias("target")
    counts = materialize_summary(stacked.groupBy("column_no", "value", target).count())

    def build_report(column_index: int, key: str) -> DataFrame:
        value = F.col("value").cast(students.schema[key].dataType).alias(key)
        report = counts.where(F.col("column_no") == column_index).select(
            value, *extra_keys[key], "count"
        )
        return sort_by(report, [key, *extra_keys[key]])

    return {
        key: build_report(column_index, key)
        for column_index, key in enumerate(extra_keys)
    }


def _grade_distribution(students: DataFrame, grade_col: str) -> DataFrame:
    return sort_by(
        value_counts(students, finite_or_null(grade_col).alias(grade_col)), [grade_col]
    )


def _outcome_counts(students: DataFrame, category_col: str) -> DataFrame:
    return sort_by(
        cross_counts(students, category_col, "target"), [category_col, "target"]
    )
