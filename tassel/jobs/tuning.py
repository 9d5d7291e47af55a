"""Job that tunes logistic regression hyperparameters on student data and saves the best model."""

from pyspark.sql import DataFrame, SparkSession

from tassel.plans.logistic_studies import logistic_cross_validation
from tassel.sources.sinks import write_table
from tassel.sources.tables import read_with_schema


def run_logistic_tuning(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Cross-validate on the students at ``input_path`` and return the log loss per parameter set.

    The best model is refitted on all usable students and saved as the ``model_terms`` table,
    which batch and streaming scoring can read directly.
    """
    losses, terms = logistic_cross_validation(
        read_with_schema(spark, input_path, "students")
    )
    write_table(terms.coalesce(1), f"{output_path}/model_terms")
    return losses
