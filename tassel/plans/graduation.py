"""Training, comparison and interpretation of the four graduation classifiers.

They predict from FEATURES whether a student graduates. Every other outcome is in the negative
class, including students who are still enrolled and those whose outcome is unknown.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tassel.functions.labels import binary_label, is_held_out
from tassel.functions.numbers import all_finite, ratio
from tassel.models import classifiers, trees
from tassel.operators.chances import roc_auc
from tassel.operators.metrics import with_binary_metrics
from tassel.operators.partitioning import repartition_deterministically
from tassel.operators.quantiles import bucket_edges
from tassel.operators.tables import rename_columns
from tassel.runtime import cached, checkpoint_eagerly, run_concurrently, create_local_df
from tassel.schema import FEATURES

FOREST_DEPTHS = (3, 5, 8)
FOREST_SIZES = (10, 20)


def build_graduation_examples(
    students: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select students with finite features, adding ``label`` and ``is_test`` (a 20% holdout)."""
    return students.where(all_finite(FEATURES)).select(
        "student_id",
        *extra_cols,
        *FEATURES,
        binary_label("target").alias("label"),
        is_held_out("student_id").alias("is_test"),
    )


def get_train_rows(examples: DataFrame) -> DataFrame:
    """Return the training split."""
    return examples.where(~F.col("is_test"))


def get_test_rows(examples: DataFrame) -> DataFrame:
    """Return the test split."""
    return examples.where(F.col("is_test"))


def fit_logistic(examples: DataFrame) -> PipelineModel:
    """Fit a strongly regularized logistic model, which keeps only the most predictive features."""
    return classifiers.fit_binary_logistic(get_train_rows(examples), FEATURES)


def fit_tree(examples: DataFrame) -> PipelineModel:
    """Fit a decision tree of depth 5."""
    return classifiers.fit_decision_tree(get_train_rows(examples), FEATURES)


def fit_forest(examples: DataFrame) -> PipelineModel:
    """Fit a random forest of 20 trees of depth 5."""
    return classifiers.fit_random_forest(get_train_rows(examples), FEATURES)


def fit_bayes(examples: DataFrame) -> PipelineModel:
    """Fit naive Bayes on quintile buckets. The edges use all examples, but not their labels."""
    edges = bucket_edges(examples, FEATURES)
    return classifiers.fit_naive_bayes(get_train_rows(examples), FEATURES, edges=edges)


CLASSIFIERS: dict[str, Callable[[DataFrame], PipelineModel]] = {
    "logistic": fit_logistic,
    "tree": fit_tree,
    "forest": fit_forest,
    "bayes": fit_bayes,
}


def model_comparison(students: DataFrame) -> DataFrame:
    """Compute test metrics for the four classifiers and a majority-class baseline."""
    label = F.col("label") == 1
    prediction = F.col("prediction") == 1
    with cached(_repartitioned_examples(students).drop("student_id")) as examples:
        positive_rate = get_train_rows(examples).agg(F.avg("label")).first()[0]
        scored_by_model = _fit_and_score_classifiers(examples)
        majority_label = F.lit(float(positive_rate > 0.5))
        scored_by_model["majority"] = get_test_rows(examples).withColumn(
            "prediction", majority_label
        )
        counts = [
            scored.agg(
                F.lit(name).alias("model"),
                F.count("*").alias("test_rows"),
                F.count_if(label).alias("test_graduates"),
                F.count_if(label & prediction).alias("tp"),
                F.count_if(~label & prediction).alias("fp"),
                F.count_if(label & ~prediction).alias("fn"),
                F.count_if(~label & ~prediction).alias("tn"),
            )
            for name, scored in scored_by_model.items()
        ]
        return with_binary_metrics(checkpoint_eagerly(reduce(DataFrame.union, counts)))


def model_ranking_quality(students: DataFrame) -> DataFrame:
    """Compute each classifier's exact AUC and Brier score on the test split.

    Accuracy evaluates a model at a single threshold. Advisers who prioritize students by risk
    depend on ranking quality, which can still be good for a strongly regularized model.
    """
    with cached(_repartitioned_examples(students).drop("student_id")) as examples:
        probabilities = [
            scored.select(
                F.lit(name).alias("model"),
                F.col("probability").alias("chance"),
                (F.col("label") == 1).alias("positive"),
            )
            for name, scored in _fit_and_score_classifiers(examples).items()
        ]
        return roc_auc(reduce(DataFrame.union, probabilities), ["model"])


def forest_size_tuning(
    students: DataFrame,
    depths: Sequence[int] = FOREST_DEPTHS,
    sizes: Sequence[int] = FOREST_SIZES,
) -> DataFrame:
    """Compute train and test accuracy per forest depth and size; ties go to the simplest model.

    Only the largest forest is fitted. The others are its subforests, all scored in a single scan.
    """
    examples = _repartitioned_examples(students)
    forest = classifiers.fit_random_forest(
        get_train_rows(examples), FEATURES, trees=max(sizes), max_depth=max(depths)
    )
    is_correct = (F.col("probability") > 0.5) == (F.col("label") == 1)
    splits = {"train": ~F.col("is_test"), "test": F.col("is_test")}
    # The unpartitioned window is safe: there is one row per hyperparameter combination.
    ranking_window = Window.orderBy(F.desc("test_accuracy"), "max_depth", "trees")
    return (
        trees.score_subforests(forest, examples, depths, sizes)
        .groupBy("max_depth", "trees")
        .agg(
            *[
                F.count_if(in_split).alias(f"{name}_rows")
                for name, in_split in splits.items()
            ],
            *[
                ratio(F.count_if(in_split & is_correct), F.count_if(in_split)).alias(
                    f"{name}_accuracy"
                )
                for name, in_split in splits.items()
            ],
        )
        .withColumn("is_best", F.row_number().over(ranking_window) == 1)
    )


def tree_leaf_rules(students: DataFrame) -> DataFrame:
    """Fit a tree of depth 5 on all examples and return one readable rule per leaf."""
    tree = classifiers.fit_decision_tree(build_graduation_examples(students), FEATURES)
    rules = trees.extract_leaf_rules(students.sparkSession, tree)
    return rename_columns(rules, {"rows": "students", "positives": "graduates"})


def forest_feature_importance(students: DataFrame) -> DataFrame:
    """Rank features by their share of the forest's total Gini impurity reduction, descending."""
    forest = fit_forest(_repartitioned_examples(students)).stages[-1]
    importances = zip(FEATURES, forest.featureImportances.toArray().tolist())
    ranked = enumerate(sorted(importances, key=lambda item: -item[1]), start=1)
    rows = [(feature, importance, rank) for rank, (feature, importance) in ranked]
    schema = "feature string, importance double, importance_rank int"
    return create_local_df(students.sparkSession, rows, schema)


def _fit_and_score_classifiers(examples: DataFrame) -> dict[str, DataFrame]:
    """Fit all CLASSIFIERS concurrently, and score the test split with each."""
    fit_tasks = [partial(fit, examples) for fit in CLASSIFIERS.values()]
    models = run_concurrently(examples.sparkSession, fit_tasks)
    test = get_test_rows(examples)
    return {
        name: classifiers.score_binary(model, test)
        for name, model in zip(CLASSIFIERS, models)
    }


def _repartitioned_examples(students: DataFrame) -> DataFrame:
    """Build deterministically partitioned examples, so a forest depends only on the data."""
    return repartition_deterministically(
        build_graduation_examples(students), "student_id", students.count()
    )
