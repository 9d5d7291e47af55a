"""Scoring of requests and enrolled students with exported models."""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import constant_array
from tassel.functions.numbers import all_finite, zero_if_negligible
from tassel.models.coefficients import score_with_coefficients, with_margins
from tassel.models.stored_trees import repartition_for_scoring, score_with_trees
from tassel.operators.ordering import top_k
from tassel.operators.quantiles import quantile_cuts
from tassel.operators.tables import filter_class
from tassel.schema import ENROLLED, FEATURES

AT_RISK_PER_SCHOOL = 10


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Select the request ID and features, deduplicated by ``request_id``."""
    return requests.select("request_id", *FEATURES).dropDuplicates(["request_id"])


def get_scorable_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests whose features are all finite."""
    return deduplicate_requests(requests.where(all_finite(FEATURES)))


def logistic_request_scores(requests: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Predict graduation probability per request and logistic model; null if a feature is missing."""
    scored = score_with_coefficients(
        deduplicate_requests(requests), coefficients, FEATURES
    )
    return scored.select("request_id", "model_name", "probability", "prediction")


def tree_request_scores(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Predict graduation probability per scorable request and stored tree or forest."""
    repartitioned = repartition_for_scoring(
        get_scorable_requests(requests), nodes, "request_id", requests.count()
    )
    return score_with_trees(repartitioned, nodes, ["request_id"], FEATURES)


def tree_score_explanations(
    requests: DataFrame, nodes: DataFrame, students: DataFrame
) -> DataFrame:
    """Compute each feature's contribution to a request's score, relative to the median student.

    The contributions are exact Shapley values: every request is scored with each subset of its
    features, with the rest set to their medians. All outputs are null if any such score is null.
    """
    medians = quantile_cuts(students, FEATURES, buckets=2)
    subsets = range(2 ** len(FEATURES))
    subset = F.col("subset")
    masked_features = {
        name: F.when(F.getbit(subset, F.lit(bit)) == 1, F.col(name)).otherwise(
            sum(medians[name])
        )
        for bit, name in enumerate(FEATURES)
    }
    max_variants = requests.count() * len(subsets)
    repartitioned = repartition_for_scoring(
        get_scorable_requests(requests), nodes, "request_id", max_variants
    )
    variants = repartitioned.withColumn(
        "subset", F.explode(F.lit(list(subsets)))
    ).withColumns(masked_features)
    scores = score_with_trees(variants, nodes, ["request_id", "subset"], FEATURES)

    probability = F.col("probability")
    agg_exprs = {
        "baseline": F.max(F.when(subset == subsets[0], probability)),
        "probability": F.max(F.when(subset == subsets[-1], probability)),
    }
    for bit, name in enumerate(FEATURES):
        weights = constant_array(
            [_shapley_weight(mask, bit) for mask in subsets], "double"
        )
        agg_exprs[f"{name}_effect"] = zero_if_negligible(
            F.sum(weights[subset] * probability)
        )
    is_complete = F.lit(all(medians.values())) & (F.count(probability) == len(subsets))
    return scores.groupBy("request_id", "model_name").agg(
        *[F.when(is_complete, expr).alias(name) for name, expr in agg_exprs.items()]
    )


def at_risk_students_by_school(
    students: DataFrame, coefficients: DataFrame, per_school: int = AT_RISK_PER_SCHOOL
) -> DataFrame:
    """Return the enrolled students least likely to graduate, per school and model.

    Ranking uses the margin, which still distinguishes students when probabilities underflow to zero.
    """
    enrolled = (
        filter_class(students, "target", ENROLLED)
        .where(F.col("school_id").isNotNull() & all_finite(FEATURES))
        .select("school_id", "student_id", *FEATURES)
    )
    margins = with_margins(enrolled, coefficients, FEATURES).drop(*FEATURES)
    highest_risk = top_k(
        margins,
        ["school_id", "model_name"],
        ["margin", "student_id"],
        per_school,
        "risk_rank",
    )
    return highest_risk.select(
        "model_name", "school_id", "risk_rank", "student_id", "margin"
    )


def _shapley_weight(subset: int, bit: int) -> float:
    """Return the signed weight of a subset's score in the Shapley value of feature ``bit``."""
    num_other_features = (subset & ~(1 << bit)).bit_count()
    weight = 1 / (len(FEATURES) * comb(len(FEATURES) - 1, num_other_features))
    return weight if subset >> bit & 1 else -weight
