"""Column profiles of the students table, for exploration before charting or modeling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tassel.functions.columns import constant_array, name_at
from tassel.functions.numbers import bucket_number, finite_or_null, overflow_safe
from tassel.operators.levels import MergeableAggregate, tree_aggregate
from tassel.operators.ordering import with_rank
from tassel.operators.quantiles import (
    SKETCH_RELATIVE_ERROR,
    bucket_edges,
    quantile_cuts,
)
from tassel.operators.summaries import distinct_values, reindex_by_columns
from tassel.operators.tables import select_numeric, stack_columns, stack_numbers
from tassel.plans.scoring import deduplicate_requests
from tassel.runtime import create_local_df
from tassel.schema import CATEGORY_CODES, FEATURES

QUINTILES = 5
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def numeric_column_profile(students: DataFrame) -> DataFrame:
    """Compute missing and zero counts, min, max, mean and sample stddev per numeric column."""
    numeric = select_numeric(students)
    value = F.col("value")
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    agg_exprs = {
        "present": F.count(value),
        "missing": F.count("*") - F.count(value),
        "zeros": F.count_if(value == 0),
        "min": F.min(value),
        "max": F.max(value),
        "mean": overflow_safe(F.avg, value),
        "stddev": F.when(is_constant, 0.0).otherwise(
            overflow_safe(F.stddev_samp, value)
        ),
    }
    summary = (
        stack_numbers(numeric, numeric.columns)
        .groupBy("column_no")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return reindex_by_columns(summary, numeric.columns, "column_name").select(
        "column_name",
        (F.col("column_no") + 1).alias("position"),
        name_at("column_no", [dtype for _, dtype in numeric.dtypes]).alias("data_type"),
        *agg_exprs,
    )


def distinct_counts_approx(students: DataFrame) -> DataFrame:
    """Compute each column's non-missing count and approximate distinct count."""

    def hash_column(name: str, dtype: str) -> Column:
        value = finite_or_null(name) if dtype == "double" else F.col(name)
        return F.when(value.isNotNull(), F.xxhash64(value)).alias(name)

    def build_stats(name: str) -> Column:
        count = F.coalesce(f"{name}_count", F.lit(0))
        return F.struct(
            F.lit(name).alias("column_name"),
            count.alias("value_count"),
            F.least(F.hll_sketch_estimate(name), count).alias("distinct_estimate"),
        )

    aggregates = {}
    for name in students.columns:
        aggregates[name] = MergeableAggregate(
            F.hll_sketch_agg(name, DISTINCT_SKETCH_BITS), F.hll_union_agg
        )
        aggregates[f"{name}_count"] = MergeableAggregate(F.count(name), F.sum)
    hashes = students.select(
        *[hash_column(name, dtype) for name, dtype in students.dtypes]
    )
    merged = tree_aggregate(hashes, [], aggregates)
    return merged.select(F.inline(F.array(*map(build_stats, students.columns))))


def distinct_category_values(students: DataFrame) -> DataFrame:
    """Rank each categorical column's distinct values for a chart axis: ascending, nulls first."""
    null_code = F.lit(None).cast("int")
    null_text = F.lit(None).cast("string")
    pairs = [(F.col(name), null_text) for name in CATEGORY_CODES] + [
        (null_code, F.col("target"))
    ]
    stacked = stack_columns(
        students,
        [F.struct(code.alias("code"), text.alias("text")) for code, text in pairs],
    )
    values = distinct_values(
        stacked, "column_no", F.col("value.code"), F.col("value.text")
    )
    return with_rank(values, ["column_no"], ["code", "text"], "axis_position").select(
        name_at("column_no", [*CATEGORY_CODES, "target"]).alias("column_name"),
        F.coalesce(F.col("code").cast("string"), "text").alias("category"),
        F.col("axis_position").cast("int"),
    )


def quintile_edges_approx(students: DataFrame) -> DataFrame:
    """Compute approximate quintile edges per feature, with the exact count of values below each."""
    cuts = quantile_cuts(students, FEATURES, QUINTILES, SKETCH_RELATIVE_ERROR)
    edges = constant_array(list(cuts.values()), "array<double>")[F.col("column_no")]
    counts_below = [
        F.count_if(F.col("value") < F.get(edges, index))
        for index in range(QUINTILES - 1)
    ]
    return (
        stack_numbers(students, FEATURES)
        .where(F.col("value").isNotNull())
        .groupBy("column_no")
        .agg(F.count("*").alias("value_count"), F.array(*counts_below).alias("below"))
        .select(
            "column_no",
            "value_count",
            F.posexplode("below").alias("index", "values_below"),
        )
        .select(
            name_at("column_no", FEATURES).alias("feature"),
            (F.col("index") + 1).alias("edge_no"),
            "value_count",
            edges[F.col("index")].alias("edge"),
            "values_below",
        )
    )


def request_feature_drift(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each feature's population stability index over the students' quintile buckets.

    Zero means that requests and students have the same bucket distribution. Add-one smoothing
    keeps the index finite when a bucket is empty.
    """
    edges = bucket_edges(students, FEATURES, QUINTILES)
    bucket_cols = [bucket_number(name, edges[name]) for name in FEATURES]
    all_buckets = [
        (column_index, bucket)
        for column_index, name in enumerate(FEATURES)
        for bucket in range(len(edges[name]) + 1)
    ]
    sources = {"student": students, "request": deduplicate_requests(requests)}
    bucketed = create_local_df(
        students.sparkSession, all_buckets, "column_no int, value int"
    )
    for source, df in sources.items():
        stacked = stack_columns(df, bucket_cols, [F.lit(True).alias(f"is_{source}")])
        bucketed = bucketed.unionByName(stacked, allowMissingColumns=True)
    counts = (
        bucketed.where(F.col("value").isNotNull())
        .groupBy("column_no", "value")
        .agg(*[F.count(f"is_{source}").alias(source) for source in sources])
    )

    feature_window = Window.partitionBy("column_no")
    smoothed_counts = {source: F.col(source) + 1 for source in sources}
    shares = {
        f"{source}_share": count / F.sum(count).over(feature_window)
        for source, count in smoothed_counts.items()
    }
    expected = F.col("student_share")
    actual = F.col("request_share")
    return (
        counts.withColumns(shares)
        .groupBy("column_no")
        .agg(
            F.count("*").cast("int").alias("buckets"),
            *[F.sum(source).alias(f"{source}_values") for source in sources],
            F.sum((actual - expected) * F.log(actual / expected)).alias(
                "stability_index"
            ),
        )
        .withColumn("column_no", name_at("column_no", FEATURES))
        .withColumnRenamed("column_no", "feature")
    )
