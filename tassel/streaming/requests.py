"""Streaming job that scores incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tassel.functions.numbers import all_finite, is_finite
from tassel.models.coefficients import score_with_coefficients
from tassel.runtime import cached, checkpoint_eagerly
from tassel.schema import FEATURES, to_ddl
from tassel.sources.sinks import write_table
from tassel.sources.tables import read_with_schema, read_stream_with_schema
from tassel.streaming.batches import batch_path, deduplicate_stream, start_stream

RESPONSE_TYPES = {
    "request_id": "bigint",
    "model_name": "string",
    "request_day": "date",
    "probability": "double",
    "prediction": "double",
}


def start_request_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    terms_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one response per request and model to ``answers``; invalid requests go to ``rejected``.

    Models are loaded from ``terms_path`` once, at stream start. Duplicates may arrive arbitrarily
    late, so requests are deduplicated by ID without a watermark.
    """
    terms = checkpoint_eagerly(read_with_schema(spark, terms_path, "model_terms"))

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as requests:
            write_table(
                _build_responses(requests, terms),
                batch_path(f"{output_path}/answers", batch_id),
            )
            write_table(
                _rejected_requests(requests),
                batch_path(f"{output_path}/rejected", batch_id),
            )

    requests = deduplicate_stream(
        read_stream_with_schema(spark, input_path, "score_requests"), "request_id"
    )
    return start_stream(requests, handle_batch, output_path, interval)


def read_responses(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all responses written by ``start_request_scoring``."""
    responses = spark.read.schema(to_ddl(RESPONSE_TYPES)).parquet(
        f"{output_path}/answers"
    )
    return responses.select(*RESPONSE_TYPES)


def _build_responses(requests: DataFrame, terms: DataFrame) -> DataFrame:
    requests_with_day = requests.withColumn(
        "request_day", F.col("requested_at").cast("date")
    )
    scored = score_with_coefficients(
        requests_with_day.where(all_finite(FEATURES)), terms, FEATURES
    )
    return scored.select(*RESPONSE_TYPES)


def _rejected_requests(requests: DataFrame) -> DataFrame:
    invalid_features = F.array_compact(
        F.array(*[F.when(~is_finite(name), name) for name in FEATURES])
    )
    return requests.where(~all_finite(FEATURES)).withColumn(
        "unusable_features", invalid_features
    )
