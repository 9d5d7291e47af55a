"""Logistic models as portable coefficient tables that any system can apply to raw columns."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.functions.columns import as_column, constant_array
from tassel.functions.numbers import all_finite, finite_or_null, row_sum, sigmoid
from tassel.models.portable import collect_if_small, replicate_per_model
from tassel.runtime import create_local_df
from tassel.schema import to_ddl
from tassel.sources.tables import TABLE_TYPES

INTERCEPT = "intercept"
# Replaces the infinite intercept of a single-class model; the sigmoid still saturates to 0 or 1.
SATURATION_MARGIN = 750.0
# No product of two doubles overflows once both are divided by this power of two.
_OVERFLOW_SCALE = 2.0**520


def terms_table(
    spark: SparkSession, name: str, features: Sequence[str], values: Sequence[float]
) -> DataFrame:
    """Build a (model_name, term, coefficient) table from an intercept and one value per feature."""
    rows = [
        (name, term, value)
        for term, value in zip((INTERCEPT, *features), values, strict=True)
    ]
    return create_local_df(spark, rows, to_ddl(TABLE_TYPES["model_terms"]))


def coefficient_table(
    spark: SparkSession, model: PipelineModel, name: str
) -> DataFrame:
    """Export a binary logistic pipeline as a ``terms_table``, including zero coefficients."""
    assembler, classifier = model.stages
    intercept = classifier.intercept
    if math.isinf(intercept):
        intercept = math.copysign(SATURATION_MARGIN, intercept)
    values = [intercept, *classifier.coefficients.toArray().tolist()]
    return terms_table(spark, name, assembler.getInputCols(), values)


def with_margins(df: DataFrame, terms: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per input row and model, with ``model_name`` and the log-odds ``margin``.

    Missing and non-finite coefficients are treated as 0, and terms other than the features and the
    intercept are ignored. The margin is null unless all features are finite. Unless ``terms`` is
    very large, the models are inlined in the query plan, so scoring needs no shuffle.
    """
    inputs = [F.lit(1.0), *map(as_column, features)]
    factors = [(F.col("_weights")[index], value) for index, value in enumerate(inputs)]
    margin = row_sum(weight * value for weight, value in factors)
    # Products that overflow to +inf and -inf sum to NaN unless they are scaled down.
    scale = _OVERFLOW_SCALE
    scaled_margin = row_sum(
        (weight / scale) * (value / scale) for weight, value in factors
    )
    margin = F.coalesce(finite_or_null(margin), scaled_margin * scale * scale)
    return (
        _with_weights(df, terms, features)
        .withColumn("margin", F.when(all_finite(features), margin))
        .drop("_weights")
    )


def score_with_coefficients(
    df: DataFrame, terms: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Apply ``with_margins`` and replace the margin with ``probability`` and ``prediction``."""
    score_cols = {
        "probability": sigmoid("margin"),
        "prediction": (F.col("margin") > 0).cast("double"),
    }
    return with_margins(df, terms, features).withColumns(score_cols).drop("margin")


def _with_weights(
    df: DataFrame, terms: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replicate each row per model and add ``_weights``: the intercept, then feature weights."""
    terms = terms.withColumn("coefficient", finite_or_null("coefficient"))
    term_names = (INTERCEPT, *features)
    rows = collect_if_small(terms)
    if rows is None:
        coefs = [
            F.max(F.when(F.col("term") == term, F.col("coefficient")))
            for term in term_names
        ]
        weights = F.array(*[F.coalesce(weight, F.lit(0.0)) for weight in coefs])
        return replicate_per_model(
            df, terms.groupBy("model_name").agg(weights.alias("_weights"))
        )

    models = defaultdict(dict)
    for row in rows:
        models[row.model_name][row.term] = row.coefficient
    entries = [
        {
            "model_name": name,
            "_weights": [coefs.get(term) or 0.0 for term in term_names],
        }
        for name, coefs in models.items()
    ]
    model_literals = constant_array(
        entries, "struct<model_name string, _weights array<double>>"
    )
    return df.select("*", F.inline(model_literals))
