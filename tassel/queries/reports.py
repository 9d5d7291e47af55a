"""Descriptive reports and dashboard chart tables computed from the students table."""

from pyspark.sql import DataFrame, SparkSession

from tassel.plans import charts, reports, scatter
from tassel.sources.tables import read_students

_BOX_PLOT_COUNT_COLUMNS = ("total_count", "value_count")


def previous_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per distinct previous grade."""
    return reports.previous_grade_distribution(read_students(spark, data_dir))


def outcome_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by gender and outcome."""
    return reports.outcome_by_gender(read_students(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of numeric columns for a heat map."""
    return reports.feature_correlations(read_students(spark, data_dir))


def sem1_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per distinct first-semester grade."""
    return reports.sem1_grade_distribution(read_students(spark, data_dir))


def outcome_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by marital status and outcome."""
    return reports.outcome_by_marital_status(read_students(spark, data_dir))


def admission_vs_sem1_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission grade, first-semester grade and outcome of every student, for a scatter plot."""
    return reports.admission_vs_sem1_grade(read_students(spark, data_dir))


def admission_vs_sem1_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of admission and first-semester grades."""
    return scatter.admission_vs_sem1_density(read_students(spark, data_dir))


def admission_vs_sem1_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 500 students per outcome for the scatter plot."""
    return scatter.admission_vs_sem1_sample(read_students(spark, data_dir))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of students per outcome."""
    return charts.outcome_distribution(read_students(spark, data_dir))


def dropout_by_admission_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dropout rate by admission grade."""
    return charts.dropout_by_admission_grade(read_students(spark, data_dir))


def semester_grades_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for both semester grades per outcome."""
    return charts.semester_grades_by_outcome(read_students(spark, data_dir)).drop(
        *_BOX_PLOT_COUNT_COLUMNS
    )


def dropout_by_scholarship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dropout by scholarship status for students with a resolved outcome."""
    return charts.dropout_by_scholarship(read_students(spark, data_dir)).drop(
        "total_count"
    )


def dropout_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dropout by age at enrolment."""
    return charts.dropout_by_age(read_students(spark, data_dir))


def dropout_by_mother_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dropout by mother's qualification."""
    return charts.dropout_by_mother_qualification(read_students(spark, data_dir))


def dropout_by_father_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dropout by father's qualification."""
    return charts.dropout_by_father_qualification(read_students(spark, data_dir))


def outcome_by_mother_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution by mother's occupation."""
    return charts.outcome_by_mother_occupation(read_students(spark, data_dir)).drop(
        "total_count"
    )


def outcome_by_father_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution by father's occupation."""
    return charts.outcome_by_father_occupation(read_students(spark, data_dir)).drop(
        "total_count"
    )


def average_grade_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean first-semester grade by number of units taken."""
    return charts.average_grade_by_units(read_students(spark, data_dir)).drop(
        "total_count"
    )


def unemployment_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the unemployment rate at enrolment per outcome."""
    return charts.unemployment_by_outcome(read_students(spark, data_dir)).drop(
        *_BOX_PLOT_COUNT_COLUMNS
    )


def inflation_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the inflation rate at enrolment per outcome."""
    return charts.inflation_by_outcome(read_students(spark, data_dir)).drop(
        *_BOX_PLOT_COUNT_COLUMNS
    )


def gdp_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for GDP at enrolment per outcome."""
    return charts.gdp_by_outcome(read_students(spark, data_dir)).drop(
        *_BOX_PLOT_COUNT_COLUMNS
    )
