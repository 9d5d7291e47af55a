"""Associations between student attributes and dropout or graduation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tassel.functions.columns import constant_array, name_at
from tassel.functions.labels import binary_label
from tassel.functions.numbers import overflow_safe, pearson, percent, ratio, row_sum
from tassel.operators.correlation import correlations_from_moments, pair_moments
from tassel.operators.summaries import reindex_by_columns, pivot_outcomes, rate_by
from tassel.operators.tables import filter_class, stack_columns, stack_numbers
from tassel.plans.charts import dropped_out
from tassel.schema import CATEGORY_CODES, MEASURES, OUTCOMES

RISK_FACTORS = (*CATEGORY_CODES, "age", "sem1_units")
DRILLDOWN_FILTERS = ("gender", "scholarship", "marital_status")


def feature_correlations_pairwise(students: DataFrame) -> DataFrame:
    """Compute heatmap correlations per outcome using pairwise-complete observations."""
    outcome_index = (
        F.array_position(constant_array(OUTCOMES, "string"), F.col("target")) - 1
    )
    labeled_students = filter_class(students, "target", *OUTCOMES)
    correlations = correlations_from_moments(
        pair_moments(labeled_students, MEASURES, "pairwise", outcome_index), MEASURES
    )
    return correlations.select(
        name_at("segment", OUTCOMES).alias("target"), *correlations.columns[1:]
    )


def graduation_correlation_ranking(students: DataFrame) -> DataFrame:
    """Rank numeric columns by their absolute correlation with graduation."""
    value, label = F.col("value"), F.col("label")
    summary = (
        stack_numbers(
            students.withColumn("label", binary_label("target")), MEASURES, ["label"]
        )
        .groupBy("column_no")
        .agg(
            F.count(value).alias("students"),
            pearson(value, label).alias("correlation"),
            overflow_safe(F.avg, F.when(label == 1, value)).alias("graduate_mean"),
            overflow_safe(F.avg, F.when(label == 0, value)).alias("other_mean"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per feature.
    rank_window = Window.orderBy(F.abs("correlation").desc_nulls_last(), "column_no")
    feature_stats = reindex_by_columns(summary, MEASURES, "feature")
    return feature_stats.withColumn(
        "strength_rank", F.row_number().over(rank_window)
    ).drop("column_no")


def dropout_risk_factors(students: DataFrame) -> DataFrame:
    """Compare each code's dropout rate with the overall rate, as ``lift`` and ``z_score``.

    The z-score accounts for group size, separating real effects from noise in small samples.
    """
    flagged = students.withColumn("dropped_out", dropped_out())
    codes = stack_columns(flagged, RISK_FACTORS, ["dropped_out"])
    rates = rate_by(codes, ["column_no", "value"], F.col("dropped_out"))
    # Every factor covers all students, so the ratio of the summed counts is the overall rate.
    overall_rate = rates.agg(
        ratio(F.sum("dropout_count"), F.sum("total_count"))
    ).scalar()
    expected_count = F.col("total_count") * F.col("overall")
    stddev = F.sqrt(expected_count * (1 - F.col("overall")))
    return rates.withColumn("overall", overall_rate).select(
        name_at("column_no", RISK_FACTORS).alias("factor"),
        F.col("value").alias("code"),
        "total_count",
        "dropout_count",
        "dropout_rate",
        ratio("dropout_count", expected_count).alias("lift"),
        ratio(F.col("dropout_count") - expected_count, stddev).alias("z_score"),
    )


def outcome_association_strength(students: DataFrame) -> DataFrame:
    """Compute chi-square and Cramér's V between each categorical column and the three outcomes."""
    outcomes = [outcome.lower() for outcome in OUTCOMES]
    codes = stack_columns(
        filter_class(students, "target", *OUTCOMES), CATEGORY_CODES, ["target"]
    )
    observed = pivot_outcomes(
        codes.dropna(), ["column_no", "value"], "target", OUTCOMES
    )
    observed = observed.select("column_no", *outcomes)
    totals = observed.groupBy("column_no").agg(
        *[F.sum(o).alias(f"all_{o}") for o in outcomes]
    )

    sample_size = row_sum(f"all_{outcome}" for outcome in outcomes)
    expected = {
        o: row_sum(outcomes) * (F.col(f"all_{o}") / sample_size) for o in outcomes
    }
    chi_square_contribution = row_sum(
        F.coalesce(ratio(F.pow(F.col(outcome) - count, 2), count), F.lit(0.0))
        for outcome, count in expected.items()
    )
    num_observed_outcomes = row_sum(
        (F.col(f"all_{outcome}") > 0).cast("bigint") for outcome in outcomes
    )
    # Safe to broadcast: the totals have one row per categorical column.
    summary = (
        observed.join(F.broadcast(totals), "column_no")
        .groupBy("column_no")
        .agg(
            F.max(sample_size).alias("students"),
            F.count("*").alias("codes"),
            F.max(num_observed_outcomes).alias("outcomes"),
            F.sum(chi_square_contribution).alias("chi_square"),
        )
    )
    min_dof = F.least("codes", "outcomes") - 1
    return (
        reindex_by_columns(summary, CATEGORY_CODES, "factor")
        .withColumn("chi_square", F.when(min_dof > 0, F.col("chi_square")))
        .withColumn(
            "cramers_v", F.sqrt(ratio("chi_square", F.col("students") * min_dof))
        )
        .drop("column_no")
    )


def dropout_drilldown(students: DataFrame) -> DataFrame:
    """Compute dropout rates for every combination of the three dashboard filters, with subtotals.

    ``by_<column>`` distinguishes an unset filter from a null value in the data. The cube runs on
    pre-aggregated counts to avoid expanding every student row into eight grouping sets.
    """
    count_columns = ("total_count", "dropout_count")
    grouping_flags = {f"by_{name}": F.grouping(name) == 0 for name in DRILLDOWN_FILTERS}
    return (
        rate_by(students, DRILLDOWN_FILTERS, dropped_out())
        .cube(*DRILLDOWN_FILTERS)
        .agg(
            *[flag.alias(name) for name, flag in grouping_flags.items()],
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .select(*grouping_flags, *DRILLDOWN_FILTERS, *count_columns)
        .withColumn("dropout_rate", percent("dropout_count", "total_count"))
    )
