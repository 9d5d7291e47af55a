"""Feature preparation, model training and evaluation queries on the students table."""

from pyspark.sql import DataFrame, SparkSession

from tassel.jobs.exports import write_example_split
from tassel.jobs.tuning import run_logistic_tuning
from tassel.operators.features import bucket_name, index_labels, with_quantile_buckets
from tassel.plans import graduation, logistic_studies, outcomes
from tassel.runtime import new_scratch_path
from tassel.schema import FEATURES
from tassel.sources.tables import read_students, table_path


def graduation_examples_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the graduation examples with a deterministic 80/20 train/test split."""
    students = read_students(spark, data_dir)
    return write_example_split(students, new_scratch_path(spark, "examples")).drop(
        "features"
    )


def outcome_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each student's outcome as a label index, with the most frequent outcome as 0."""
    return index_labels(
        read_students(spark, data_dir).select("student_id", "target"), "target"
    )


def feature_quintile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each student a quintile bucket for every feature, using exact edges."""
    bucketed = with_quantile_buckets(read_students(spark, data_dir), FEATURES)
    return bucketed.select("student_id", *map(bucket_name, FEATURES))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four graduation classifiers and a constant baseline on the same test set."""
    return graduation.model_comparison(read_students(spark, data_dir))


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each graduation classifier's threshold-independent ranking on the test set."""
    return graduation.model_ranking_quality(read_students(spark, data_dir))


def forest_size_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate random forests with different depths and tree counts on held-out students."""
    return graduation.forest_size_tuning(read_students(spark, data_dir))


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readable rules from the graduation decision tree, with each rule's coverage."""
    return graduation.tree_leaf_rules(read_students(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the graduation random forest."""
    return graduation.forest_feature_importance(read_students(spark, data_dir))


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic graduation model's regularisation path to show when features enter."""
    return logistic_studies.logistic_penalty_path(read_students(spark, data_dir))


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold log loss per logistic hyperparameter set; refit and save the best model."""
    output_path = new_scratch_path(spark, "logistic-tuning")
    return run_logistic_tuning(spark, table_path(data_dir, "students"), output_path)


def cohort_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well earlier cohorts predicted each next one."""
    return logistic_studies.cohort_backtest(read_students(spark, data_dir))


def school_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic graduation model for each school."""
    return logistic_studies.school_logistic_models(read_students(spark, data_dir))


def enrolled_dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dropout risk of each currently enrolled student."""
    return outcomes.enrolled_dropout_risk(read_students(spark, data_dir))


def outcome_forest_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for held-out students with a random forest on all features."""
    return outcomes.outcome_forest_all_features(read_students(spark, data_dir))
