"""Streaming job that tracks daily accuracy metrics per forecaster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tassel.jobs.states import VersionedStateTable
from tassel.operators.metrics import weighted_metrics
from tassel.plans.changes import states_from_register
from tassel.plans.forecasts import with_outcomes
from tassel.runtime import cached
from tassel.schema import to_ddl
from tassel.sources.sinks import write_table
from tassel.sources.tables import read_with_schema, read_stream_with_schema
from tassel.sources.versions import DoubleBufferedOutput
from tassel.streaming.batches import merge_into_totals, deduplicate_stream, start_stream

DAY_KEY = ("forecaster", "forecast_day")
DAILY_ACCURACY_TYPES = {
    "forecaster": "string",
    "forecast_day": "date",
    "pairs": "bigint",
    "accuracy": "double",
    "weighted_f1": "double",
}


def start_daily_accuracy(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    students_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Evaluate forecasts against the outcomes at ``students_path`` and update ``daily_accuracy``.

    Forecasts are deduplicated and counted on the day they were made, however late they arrive.
    Confusion matrix counts are stored per day, so a late forecast updates that day's metrics.
    Outcomes are stored by student at first start, and each batch looks up only those it needs.
    """
    outcomes = VersionedStateTable(spark, f"{output_path}/outcomes")
    if outcomes.versions.latest() is None:
        outcomes.create(
            states_from_register(
                read_with_schema(spark, students_path, "students"), ["target"]
            )
        )
    students = outcomes.read()

    def sum_confusion_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*DAY_KEY, "label", "prediction").agg(
            F.sum("pairs").alias("pairs")
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so the join sees few rows per student, however many forecasts they have.
        aggregated = batch.groupBy(*batch.columns).agg(F.count("*").alias("pairs"))
        with cached(aggregated) as forecasts:
            candidate_students = students.where(outcomes.filter_for(forecasts))
            counts = sum_confusion_counts(with_outcomes(forecasts, candidate_students))
            totals = merge_into_totals(
                counts, sum_confusion_counts, f"{output_path}/totals", batch_id
            )
        with DoubleBufferedOutput(
            spark, f"{output_path}/daily_accuracy"
        ).replacing() as target_dir:
            write_table(
                weighted_metrics(totals, DAY_KEY).select(*DAILY_ACCURACY_TYPES),
                target_dir,
            )

    valid_forecasts = (
        read_stream_with_schema(spark, input_path, "forecasts")
        .select(
            "forecast_id",
            "student_id",
            "forecaster",
            F.col("made_at").cast("date").alias("forecast_day"),
            F.col("predicted").alias("prediction"),
        )
        .dropna()
    )
    forecasts = deduplicate_stream(valid_forecasts, "forecast_id").drop("forecast_id")
    return start_stream(forecasts, handle_batch, output_path, interval)


def read_daily_accuracy(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest table published by ``start_daily_accuracy``."""
    active_dir = DoubleBufferedOutput(spark, f"{output_path}/daily_accuracy").current()
    return spark.read.schema(to_ddl(DAILY_ACCURACY_TYPES)).parquet(active_dir)
