"""Data profiling, risk factor and per-school queries on the students table."""

from pyspark.sql import DataFrame, SparkSession

from tassel.operators.quantiles import approx_five_number_summary
from tassel.operators.tables import preview
from tassel.plans import factors, profiles, schools
from tassel.schema import CONTINUOUS_MEASURES
from tassel.sources.tables import read_students


def student_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 student records, ordered by ID."""
    return preview(read_students(spark, data_dir), ["student_id"])


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column: missing values, zeros, range, mean and dispersion."""
    return profiles.numeric_column_profile(read_students(spark, data_dir))


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each categorical column, in a stable order for chart axes."""
    return profiles.distinct_category_values(read_students(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column to identify those that need binning."""
    return profiles.distinct_counts_approx(read_students(spark, data_dir))


def quintile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile edges per feature and the exact student count below each."""
    return profiles.quintile_edges_approx(read_students(spark, data_dir))


def outcome_boxes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics per continuous column and outcome in one scan."""
    students = read_students(spark, data_dir)
    return approx_five_number_summary(students, ["target"], CONTINUOUS_MEASURES)


def feature_correlations_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a correlation matrix per outcome, excluding missing values pairwise."""
    return factors.feature_correlations_pairwise(read_students(spark, data_dir))


def graduation_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by strength of correlation with graduation, for feature selection."""
    return factors.graduation_correlation_ranking(read_students(spark, data_dir))


def dropout_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's dropout rate with the overall rate."""
    return factors.dropout_risk_factors(read_students(spark, data_dir))


def outcome_association_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each categorical column and the outcome."""
    return factors.outcome_association_strength(read_students(spark, data_dir))


def dropout_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dropout by gender, scholarship and marital status, including all subtotals."""
    return factors.dropout_drilldown(read_students(spark, data_dir))


def school_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes, dropout rates and grade statistics per school."""
    return schools.school_outcome_summary(read_students(spark, data_dir))


def school_expected_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's observed dropout count with the expected count for its intake."""
    return schools.school_expected_dropouts(read_students(spark, data_dir))


def school_grade_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for three grade columns per school and outcome."""
    return schools.school_grade_boxes(read_students(spark, data_dir))


def cohort_dropout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's dropout rate by cohort, alongside the rate across all schools."""
    return schools.cohort_dropout_trend(read_students(spark, data_dir))
