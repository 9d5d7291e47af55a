"""Aggregate tables for the dashboard charts.

Outcomes are matched exactly. The dropout rate denominator varies by chart and is documented on
each function. ``total_count`` always counts all students in the group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.labels import flag_label
from tassel.functions.numbers import (
    complement_count,
    complement_rate,
    finite_or_null,
    integer_bin,
    overflow_safe,
    row_percent,
)
from tassel.operators.partitioning import materialize_summary
from tassel.operators.quantiles import five_number_summary
from tassel.operators.summaries import (
    class_count_exprs,
    class_distribution,
    mean_by,
    pivot_outcomes,
    rate_by,
    resolved_rate_by,
    with_percentage,
    with_rate,
    with_resolved_rate,
)
from tassel.operators.tables import sort_by, stack_columns
from tassel.schema import DROPOUT, OUTCOMES, PARENT_CODES, RESOLVED_OUTCOMES

SEMESTER_GRADES = ("sem1_grade", "sem2_grade")
ECONOMIC_INDICATORS = ("unemployment_rate", "inflation_rate", "gdp")
_OUTCOME_COUNTS = [outcome.lower() for outcome in OUTCOMES]


def dropped_out() -> Column:
    """Return a predicate that is true when ``target`` exactly matches ``DROPOUT``."""
    return F.col("target") == DROPOUT


def admission_grade_bin() -> Column:
    """Bin the admission grade to whole points, aliased as ``grade_bin``."""
    return integer_bin("admission_grade").alias("grade_bin")


def outcome_distribution(students: DataFrame) -> DataFrame:
    """Compute the count and percentage of students per outcome."""
    return class_distribution(students, "target")


def dropout_by_admission_grade(students: DataFrame) -> DataFrame:
    """Compute the dropout rate among all students per one-point admission grade bin."""
    return _with_non_dropout_rate(
        rate_by(students, [admission_grade_bin()], dropped_out())
    )


def semester_grades_by_outcome(students: DataFrame) -> DataFrame:
    """Compute box plot statistics for both semester grades per outcome."""
    return five_number_summary(students, ["target"], SEMESTER_GRADES)


def dropout_by_scholarship(students: DataFrame) -> DataFrame:
    """Compute the dropout rate by scholarship status, among dropouts and graduates only."""
    rates = resolved_rate_by(
        students,
        ["scholarship"],
        "target",
        OUTCOMES,
        event=DROPOUT,
        resolved=RESOLVED_OUTCOMES,
    )
    return _with_scholarship_label(rates)


def dropout_by_age(students: DataFrame) -> DataFrame:
    """Count dropouts and all other students by age at enrolment."""
    return _dropout_counts_by(students, "age")


def dropout_by_mother_qualification(students: DataFrame) -> DataFrame:
    """Count dropouts and all other students by mother's qualification."""
    return _dropout_counts_by(students, "mother_qualification")


def dropout_by_father_qualification(students: DataFrame) -> DataFrame:
    """Count dropouts and all other students by father's qualification."""
    return _dropout_counts_by(students, "father_qualification")


def outcome_by_mother_occupation(students: DataFrame) -> DataFrame:
    """Compute the three outcome counts and the dropout rate among them by mother's occupation."""
    return _outcome_counts_by(students, "mother_occupation")


def outcome_by_father_occupation(students: DataFrame) -> DataFrame:
    """Compute the three outcome counts and the dropout rate among them by father's occupation."""
    return _outcome_counts_by(students, "father_occupation")


def average_grade_by_units(students: DataFrame) -> DataFrame:
    """Compute the mean first-semester grade, including zeros, by number of units taken."""
    return sort_by(
        mean_by(students, ["sem1_units"], "sem1_grade", "average_grade"), ["sem1_units"]
    )


def unemployment_by_outcome(students: DataFrame) -> DataFrame:
    """Compute box plot statistics for the unemployment rate at enrolment per outcome."""
    return five_number_summary(students, ["target"], ["unemployment_rate"])


def inflation_by_outcome(students: DataFrame) -> DataFrame:
    """Compute box plot statistics for the inflation rate at enrolment per outcome."""
    return five_number_summary(students, ["target"], ["inflation_rate"])


def gdp_by_outcome(students: DataFrame) -> DataFrame:
    """Compute box plot statistics for GDP at enrolment per outcome."""
    return five_number_summary(students, ["target"], ["gdp"])


def count_charts(students: DataFrame) -> dict[str, DataFrame]:
    """Build the eight chart tables grouped by code or bin in one scan, keyed by chart name."""
    keys = {"grade_bin": admission_grade_bin()}
    keys |= {name: name for name in ("scholarship", "age", *PARENT_CODES, "sem1_units")}
    average_grade = overflow_safe(F.avg, finite_or_null("sem1_grade")).alias(
        "average_grade"
    )
    stacked = stack_columns(students, list(keys.values()), ["target", "sem1_grade"])
    grouped = stacked.groupBy("column_no", "value")
    counts = materialize_summary(
        grouped.agg(*class_count_exprs("target", OUTCOMES), average_grade)
    )

    def select_summary(key: str, *metrics: Column | str) -> DataFrame:
        key_counts = counts.where(F.col("column_no") == list(keys).index(key))
        return key_counts.select(F.col("value").alias(key), "total_count", *metrics)

    def compute_rates(key: str) -> DataFrame:
        return with_rate(select_summary(key, F.col("dropout").alias("dropout_count")))

    scholarship_rates = with_resolved_rate(
        select_summary("scholarship", *_OUTCOME_COUNTS), DROPOUT, RESOLVED_OUTCOMES
    )
    return {
        "dropout_by_admission_grade": _with_non_dropout_rate(
            compute_rates("grade_bin")
        ),
        "dropout_by_scholarship": _with_scholarship_label(scholarship_rates),
        "dropout_by_age": _with_non_dropout_count(compute_rates("age")),
        "dropout_by_mother_qualification": _with_non_dropout_count(
            compute_rates("mother_qualification")
        ),
        "dropout_by_father_qualification": _with_non_dropout_count(
            compute_rates("father_qualification")
        ),
        "outcome_by_mother_occupation": _with_dropout_rate(
            select_summary("mother_occupation", *_OUTCOME_COUNTS)
        ),
        "outcome_by_father_occupation": _with_dropout_rate(
            select_summary("father_occupation", *_OUTCOME_COUNTS)
        ),
        "average_grade_by_units": select_summary("sem1_units", "average_grade"),
    }


def outcome_charts(students: DataFrame) -> dict[str, DataFrame]:
    """Build the five chart tables grouped by outcome in one scan, keyed by chart name."""
    stats = materialize_summary(
        five_number_summary(
            students, ["target"], [*SEMESTER_GRADES, *ECONOMIC_INDICATORS]
        )
    )

    def filter_measures(*measures: str) -> DataFrame:
        return stats.where(F.col("measure").isin(*measures))

    outcome_counts = filter_measures("gdp").select(
        "target", F.col("total_count").alias("count")
    )
    return {
        "outcome_distribution": with_percentage(outcome_counts),
        "semester_grades_by_outcome": filter_measures(*SEMESTER_GRADES),
        "unemployment_by_outcome": filter_measures("unemployment_rate"),
        "inflation_by_outcome": filter_measures("inflation_rate"),
        "gdp_by_outcome": filter_measures("gdp"),
    }


def _dropout_counts_by(students: DataFrame, key: str) -> DataFrame:
    return _with_non_dropout_count(rate_by(students, [key], dropped_out()))


def _outcome_counts_by(students: DataFrame, key: str) -> DataFrame:
    return _with_dropout_rate(pivot_outcomes(students, [key], "target", OUTCOMES))


def _with_non_dropout_rate(rates: DataFrame) -> DataFrame:
    return _sort_by_first_column(
        rates.withColumn("non_dropout_rate", complement_rate("dropout_rate"))
    )


def _with_non_dropout_count(rates: DataFrame) -> DataFrame:
    non_dropout_count = complement_count("total_count", "dropout_count")
    return _sort_by_first_column(
        rates.withColumn("non_dropout_count", non_dropout_count)
    )


def _with_dropout_rate(counts: DataFrame) -> DataFrame:
    return _sort_by_first_column(
        counts.withColumn("dropout_rate", row_percent("dropout", _OUTCOME_COUNTS))
    )


def _with_scholarship_label(rates: DataFrame) -> DataFrame:
    label = flag_label("scholarship", "Scholarship", "No scholarship")
    return rates.select(
        "scholarship", label.alias("scholarship_label"), *rates.columns[1:]
    )


def _sort_by_first_column(df: DataFrame) -> DataFrame:
    return sort_by(df, df.columns[:1])
