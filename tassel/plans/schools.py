"""Per-school metrics. The number of schools is unbounded, and their sizes may be heavily skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tassel.functions.numbers import (
    finite_or_null,
    overflow_safe,
    pearson,
    percent,
    ratio,
)
from tassel.operators.partitioning import broadcast_if_small
from tassel.operators.quantiles import five_number_summary_of_many
from tassel.operators.summaries import class_count_exprs
from tassel.operators.tables import filter_class
from tassel.plans.charts import admission_grade_bin, dropped_out
from tassel.runtime import checkpoint_eagerly
from tassel.schema import OUTCOMES

BOX_PLOT_GRADES = ("admission_grade", "sem1_grade", "sem2_grade")


def school_outcome_summary(students: DataFrame) -> DataFrame:
    """Compute each school's size, outcome counts, dropout rates and grade statistics.

    ``dropout_rate`` is among all its students, ``resolved_dropout_rate`` among those who have
    dropped out or graduated.
    """
    school_stats = students.groupBy("school_id").agg(
        *class_count_exprs("target", OUTCOMES),
        overflow_safe(F.avg, finite_or_null("sem1_grade")).alias("average_grade"),
        pearson(finite_or_null("admission_grade"), finite_or_null("sem1_grade")).alias(
            "grade_correlation"
        ),
    )
    # The extra scan is cheap: a row count reads no columns.
    total_students = students.agg(F.count("*")).scalar()
    return school_stats.select(
        "school_id",
        "total_count",
        percent("total_count", total_students).alias("percentage"),
        "dropout",
        "enrolled",
        "graduate",
        percent("dropout", "total_count").alias("dropout_rate"),
        percent("dropout", F.col("dropout") + F.col("graduate")).alias(
            "resolved_dropout_rate"
        ),
        "average_grade",
        "grade_correlation",
    )


def school_expected_dropouts(students: DataFrame) -> DataFrame:
    """Compare each school's observed dropouts with the number expected from its student mix.

    A student's dropout probability is the rate across all schools among students with the same
    age, scholarship and admission grade bin. Students without a school are excluded.
    """
    peer_group_cols = ["age", "scholarship", admission_grade_bin()]
    group_counts = checkpoint_eagerly(
        students.where(F.col("school_id").isNotNull())
        .groupBy("school_id", *peer_group_cols)
        .agg(
            F.count("*").alias("students"), F.count_if(dropped_out()).alias("dropouts")
        )
        .withColumn("peers", F.struct("age", "scholarship", "grade_bin"))
    )
    peer_rates = group_counts.groupBy("peers").agg(
        (F.sum("dropouts") / F.sum("students")).alias("chance")
    )
    expected = F.col("students") * F.col("chance")
    return (
        group_counts.join(broadcast_if_small(checkpoint_eagerly(peer_rates)), "peers")
        .groupBy("school_id")
        .agg(
            F.sum("students").alias("total_count"),
            F.sum("dropouts").alias("dropout_count"),
            F.sum(expected).alias("expected_dropouts"),
            F.sqrt(F.sum(expected * (1 - F.col("chance")))).alias("expected_stddev"),
        )
        .withColumn("dropout_ratio", ratio("dropout_count", "expected_dropouts"))
    )


def school_grade_boxes(students: DataFrame) -> DataFrame:
    """Compute exact box plot statistics for three grades per school and outcome."""
    labeled_students = filter_class(students, "target", *OUTCOMES)
    box_stats = five_number_summary_of_many(
        labeled_students, ["school_id", "target"], BOX_PLOT_GRADES
    )
    return box_stats.where(F.col("value_count") > 0).drop("total_count")


def cohort_dropout_trend(students: DataFrame) -> DataFrame:
    """Compute dropout rates per school and cohort, with the prior-year and all-school rates."""
    cohorts = checkpoint_eagerly(
        students.where(F.col("cohort_year").isNotNull())
        .groupBy("school_id", "cohort_year")
        .agg(
            F.count("*").alias("total_count"),
            F.count_if(dropped_out()).alias("dropouts"),
            overflow_safe(F.avg, finite_or_null("unemployment_rate")).alias(
                "mean_unemployment"
            ),
        )
    )
    overall_rates = cohorts.groupBy("cohort_year").agg(
        percent(F.sum("dropouts"), F.sum("total_count")).alias("cohort_rate")
    )
    # Years are smallints, which bounds both the broadcast side and each window partition.
    school_window = Window.partitionBy("school_id").orderBy("cohort_year")
    is_consecutive_year = (
        F.lag("cohort_year").over(school_window) == F.col("cohort_year").cast("int") - 1
    )
    rate = percent("dropouts", "total_count")
    return cohorts.join(F.broadcast(overall_rates), "cohort_year").select(
        "school_id",
        "cohort_year",
        "total_count",
        rate.alias("dropout_rate"),
        F.when(is_consecutive_year, F.lag(rate).over(school_window)).alias(
            "previous_rate"
        ),
        "cohort_rate",
        "mean_unemployment",
    )
