"""MLlib classifiers. Each fit function returns a pipeline that scores raw columns.

Training data must have the feature columns and a double ``label`` with a zero-based class index.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.functions.columns import as_columns
from tassel.functions.labels import SEED
from tassel.operators.features import bucket_name, build_feature_assembler
from tassel.operators.quantiles import bucket_edges
from tassel.sources.sinks import check_safe_to_overwrite

# Too small to change any sum of row weights, yet enough for MLlib to register the row's class.
_PLACEHOLDER_WEIGHT = 1e-100


def fit_pipeline(
    train: DataFrame, stages: Sequence[Estimator | Transformer]
) -> PipelineModel:
    """Fit feature stages and a classifier as a single pipeline."""
    _require_rows(not train.isEmpty())
    return Pipeline(stages=list(stages)).fit(train)


def fit_multinomial_logistic(
    train: DataFrame, features: Sequence[str], max_iter: int = 100, reg: float = 0.01
) -> PipelineModel:
    """Fit a softmax regression with L2 regularisation."""
    classifier = LogisticRegression(
        family="multinomial", maxIter=max_iter, regParam=reg
    )
    return fit_pipeline(train, [build_feature_assembler(features), classifier])


def fit_binary_logistic(
    train: DataFrame,
    features: Sequence[str],
    max_iter: int = 10,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
) -> PipelineModel:
    """Fit an elastic-net logistic regression. The defaults keep only the strongest features."""
    classifier = LogisticRegression(
        family="binomial", maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio
    )
    # Omit the label metadata: with it, MLlib treats a constant label as 1 even when it is 0.
    return fit_pipeline(train, [build_feature_assembler(features), classifier])


def fit_decision_tree(
    train: DataFrame,
    features: Sequence[str],
    max_depth: int = 5,
    seed: int = SEED,
    classes: int = 2,
) -> PipelineModel:
    """Fit a decision tree using Gini impurity and 32 bins per feature."""
    classifier = DecisionTreeClassifier(maxDepth=max_depth, seed=seed)
    return fit_pipeline(
        with_label_metadata(train, classes),
        [build_feature_assembler(features), classifier],
    )


def fit_random_forest(
    train: DataFrame,
    features: Sequence[str],
    trees: int = 20,
    max_depth: int = 5,
    seed: int = SEED,
    classes: int = 2,
    features_per_node: str = "sqrt",
) -> PipelineModel:
    """Fit a random forest using Gini impurity and bootstrap sampling."""
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy=features_per_node,
    )
    return fit_pipeline(
        with_label_metadata(train, classes),
        [build_feature_assembler(features), classifier],
    )


def fit_naive_bayes(
    train: DataFrame,
    features: Sequence[str],
    smoothing: float = 1.0,
    edges: Mapping[str, Sequence[float]] | None = None,
    classes: int = 2,
) -> PipelineModel:
    """Fit multinomial naive Bayes, treating each feature's bucket index as a count.

    The bucket ``edges`` are stored in the model and default to the training quintiles.
    """
    edges = edges or bucket_edges(train, features)
    _require_rows(all(edges.values()))
    bucket_cols = [bucket_name(name) for name in features]
    # Bucketizer orders -0.0 before 0.0, so split at -0.0 to put both zeros in the same bucket.
    splits = [
        [-math.inf, *[edge or -0.0 for edge in edges[name]], math.inf]
        for name in features
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=bucket_cols
    )
    # Add one placeholder row per class, in bucket 0, so empty classes still get a smoothed prior.
    placeholders = train.sparkSession.range(0, classes, numPartitions=1).select(
        *[F.lit(-math.inf).alias(name) for name in features],
        F.col("id").cast("double").alias("label"),
        F.lit(_PLACEHOLDER_WEIGHT).alias("_weight"),
    )
    weighted = train.select(*as_columns(features), "label", F.lit(1.0).alias("_weight"))
    classifier = NaiveBayes(
        modelType="multinomial", smoothing=smoothing, weightCol="_weight"
    )
    stages = [bucketizer, build_feature_assembler(bucket_cols), classifier]
    return fit_pipeline(weighted.unionByName(placeholders), stages)


def with_label_metadata(train: DataFrame, classes: int) -> DataFrame:
    """Set the class count in the ``label`` metadata, to avoid a scan and allow absent classes."""
    return train.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": classes}}
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and a ``probability`` array with one entry per class."""
    scored = model.transform(df).drop("features", "rawPrediction")
    return scored.withColumn("probability", vector_to_array(F.col("probability")))


def score_binary(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1, and a ``prediction`` of 1 where it exceeds 0.5."""
    if (n_classes := model.stages[-1].numClasses) > 2:
        raise ValueError(
            f"The model has {n_classes} classes, so it gives no single probability"
        )
    scored = score(model, df).withColumn("probability", F.col("probability")[1])
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with all its feature stages, overwriting any existing model."""
    check_safe_to_overwrite(SparkSession.active(), path)
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model written by ``save_model``."""
    return PipelineModel.load(path)


def _require_rows(has_rows: bool) -> None:
    if not has_rows:
        raise ValueError("There are no usable rows to train on")
