"""Binning and sampling to plot admission vs. first-semester grade at any data volume."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.functions.labels import key_digest, hash_fraction
from tassel.functions.numbers import all_finite, integer_bin, percent, ratio
from tassel.operators.ordering import top_k
from tassel.operators.summaries import pivot_outcomes, value_counts
from tassel.operators.tables import filter_class
from tassel.runtime import checkpoint_eagerly
from tassel.schema import OUTCOMES

GRADE_COLUMNS = ("admission_grade", "sem1_grade")
SAMPLE_SIZE = 500
# Expected number of first-pass candidates, as a multiple of the sample size.
OVERSAMPLING_FACTOR = 2.0


def admission_vs_sem1_density(students: DataFrame) -> DataFrame:
    """Compute outcome counts and the dropout rate per non-empty cell of an integer grade grid."""
    bins = {
        "admission_bin": integer_bin("admission_grade"),
        "sem1_bin": integer_bin("sem1_grade"),
    }
    binned = students.withColumns(bins).dropna(subset=list(bins))
    bin_counts = pivot_outcomes(binned, list(bins), "target", OUTCOMES)
    return bin_counts.withColumn("dropout_rate", percent("dropout", "total_count"))


def admission_vs_sem1_sample(
    students: DataFrame,
    size: int = SAMPLE_SIZE,
    oversampling: float = OVERSAMPLING_FACTOR,
) -> DataFrame:
    """Return a stratified sample of up to ``size`` students per outcome, with sampling weights.

    Selecting the smallest key digests makes the sample deterministic. Digests are uniformly
    distributed, so only the low end of their range needs to be ranked. Falls back to ranking all
    students if that yields too few.
    """
    eligible = filter_class(students, "target", *OUTCOMES).where(
        all_finite(GRADE_COLUMNS)
    )
    # Safe to collect: there are at most three rows.
    counts = dict.fromkeys(OUTCOMES, 0) | dict(
        value_counts(eligible, "target").collect()
    )
    stratum_size = F.create_map(*map(F.lit, chain(*counts.items())))[F.col("target")]
    points = eligible.select(
        "student_id",
        "target",
        *GRADE_COLUMNS,
        ratio(stratum_size, F.least(stratum_size, F.lit(size))).alias("weight"),
        key_digest("student_id").alias("digest"),
    )

    def sample_by_digest(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, ["target"], ["digest", "student_id"], size).drop(
            "digest", "rank"
        )

    is_candidate = hash_fraction("student_id") * F.col("weight") < oversampling
    sample = checkpoint_eagerly(sample_by_digest(points.where(is_candidate)))
    is_complete = sample.count() == sum(min(count, size) for count in counts.values())
    return sample if is_complete else sample_by_digest(points)
