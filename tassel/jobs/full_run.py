"""Resumable end-to-end pipeline: ingestion, reports, chart tables and five models.

Each stage writes to a hidden staging directory that is moved to its final path on completion.
A restart skips any stage whose output directory already exists.
"""

import logging
from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tassel.jobs.dashboard import publish_charts
from tassel.jobs.load import MALFORMED, Delivery, load_student_files, open_delivery
from tassel.jobs.reports import publish_reports
from tassel.jobs.training import (
    SUMMARY_FILE,
    train_graduation_model,
    train_outcome_softmax,
)
from tassel.plans.graduation import CLASSIFIERS
from tassel.runtime import run_concurrently, create_local_df
from tassel.schema import to_ddl
from tassel.sources import folders
from tassel.sources.lines import RECORD

log = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"
MANIFEST_TYPES = {
    "stage": "string",
    "used_rows": "bigint",
    "unused_rows": "bigint",
    "test_rows": "bigint",
    "accuracy": "double",
}


def _publish_tables(
    publish: Callable[[DataFrame, str], object], delivery: Delivery, path: str
) -> None:
    publish(delivery.records, path)
    counts = delivery.counts
    summary = {"used_records": counts[RECORD], "malformed_lines": counts[MALFORMED]}
    folders.write_document(
        delivery.records.sparkSession, f"{path}/{SUMMARY_FILE}", summary
    )


# Stages are independent. Each reads the delivery and writes output and a summary to its directory.
STAGES: dict[str, Callable[[Delivery, str], object]] = {
    "descriptive_reports": partial(_publish_tables, publish_reports),
    "dashboard_tables": partial(_publish_tables, publish_charts),
    "outcome_softmax": train_outcome_softmax,
    **{
        f"graduation_{name}": partial(train_graduation_model, classifier=name)
        for name in CLASSIFIERS
    },
}


def run_full_analysis(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Run all stages not yet completed in ``output_path`` and return the run manifest.

    ``manifest.json`` is rewritten whenever a stage finishes. A failed stage does not block
    the others; its exception is raised after they finish.
    """
    delivery = _load_or_resume(spark, input_path, output_path)
    data_line_count = delivery.counts[RECORD] + delivery.counts[MALFORMED]
    completed_stages, manifest_lock = {}, Lock()

    def run_stage(stage: str) -> tuple:
        if folders.exists(spark, f"{output_path}/{stage}"):
            log.info("Stage %s was already finished", stage)
        else:
            with folders.staged(spark, output_path, stage) as staging_dir:
                STAGES[stage](delivery, staging_dir)
            log.info("Finished stage %s", stage)
        summary = folders.read_document(spark, f"{output_path}/{stage}/{SUMMARY_FILE}")
        used_rows = summary["used_records"]
        row = (
            stage,
            used_rows,
            data_line_count - used_rows,
            summary.get("test_rows"),
            summary.get("accuracy"),
        )
        with manifest_lock:
            completed_stages[stage] = dict(zip(MANIFEST_TYPES, row))
            manifest = [
                completed_stages[name] for name in STAGES if name in completed_stages
            ]
            folders.write_document(spark, f"{output_path}/{MANIFEST_FILE}", manifest)
        return row

    rows = run_concurrently(spark, [partial(run_stage, stage) for stage in STAGES])
    return create_local_df(spark, rows, to_ddl(MANIFEST_TYPES))


def _load_or_resume(spark: SparkSession, input_path: str, output_path: str) -> Delivery:
    """Load the input unless already loaded. Raise ``ValueError`` if resuming with different input."""
    source = {"path": input_path, **folders.get_content_summary(spark, input_path)}
    delivery_path = f"{output_path}/delivery"
    if not folders.exists(spark, delivery_path):
        with folders.staged(spark, output_path, "delivery") as staging_dir:
            load_student_files(spark, input_path, staging_dir)
            folders.write_document(spark, f"{staging_dir}/source.json", source)
    elif (
        original_source := folders.read_document(spark, f"{delivery_path}/source.json")
    ) != source:
        raise ValueError(
            f"{output_path} holds a run on {original_source}, not on {source}; use a new output folder"
        )
    return open_delivery(spark, delivery_path)
