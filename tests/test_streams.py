"""Streaming results must match batch results despite out-of-order data, restarts and replays."""

import math
import os
import random
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tassel.jobs.load import (
    select_malformed_lines,
    select_valid_records,
    read_parsed_lines,
)
from tassel.plans.forecasts import with_outcomes
from tassel.schema import FEATURES
from tassel.sources.sinks import write_table
from tassel.sources.tables import read_stream_with_schema, table_path
from tassel.sources.versions import DoubleBufferedOutput
from tassel.streaming import deliveries, forecasts, requests, schools
from tassel.streaming.batches import deduplicate_stream, start_stream
from tests.support.compare import assert_matches_definition, run_sql_definition
from tests.support.plans import get_query_plan
from tests.support.tables import (
    HEADER,
    make_student_lines,
    hours_after_start,
    line_text,
    read_rows,
    write_rows,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, output):
    """Feed a table to a stream in three random parts, restarting the query between them.

    Each file's modification time is weeks older than the previous one's. After the second batch,
    its commit log entry is deleted to simulate a crash between writing and committing. Spark then
    replays that batch.
    """

    def run(table_name, start_query):
        rows = read_rows(awkward_dir, table_name)
        random.Random(1).shuffle(rows)
        for part in range(3):
            file = tmp_path / "in" / f"{part}.parquet"
            write_rows(file, table_name, rows[part::3])
            mtime = (datetime.now() - timedelta(days=40 * part)).timestamp()
            os.utime(file, (mtime, mtime))
            query = start_query(spark, str(tmp_path / "in"), output)
            query.awaitTermination()
            if part == 1:
                for name in ("1", ".1.crc"):
                    (tmp_path / "out" / "checkpoint" / "commits" / name).unlink()
        assert [progress.batchId for progress in query.recentProgress][:2] == [1, 2]

    return run


def test_outcome_shares_and_parsed_records_match_batch(
    spark, replay, awkward_dir, output
):
    replay("student_lines", deliveries.start_outcome_shares)
    shares = deliveries.read_outcome_shares(spark, output)
    assert_matches_definition(shares, awkward_dir, "stream_outcome_distribution")
    parsed_lines = read_parsed_lines(spark, f"{output}/lines")
    assert_matches_definition(
        select_valid_records(parsed_lines), awkward_dir, "student_files_load"
    )
    line_types = [
        line[-1] for line in run_sql_definition(awkward_dir, "classified_lines")
    ]
    assert select_malformed_lines(parsed_lines).count() == line_types.count(
        "wrong_width"
    ) + line_types.count("bad_values")


def test_each_request_is_scored_or_rejected_exactly_once(
    spark, replay, awkward_dir, output
):
    terms_path = table_path(awkward_dir, "model_terms")
    replay(
        "score_requests", partial(requests.start_request_scoring, terms_path=terms_path)
    )
    responses = requests.read_responses(spark, output)
    assert_matches_definition(responses, awkward_dir, "stream_request_scoring")
    invalid_features = {
        row["request_id"]: [
            n for n in FEATURES if row[n] is None or not math.isfinite(row[n])
        ]
        for row in read_rows(awkward_dir, "score_requests")
    }
    rejected = spark.read.parquet(f"{output}/rejected").select(
        "request_id", "unusable_features"
    )
    assert sorted(rejected.collect()) == sorted(
        item for item in invalid_features.items() if item[1]
    )


def test_late_forecasts_update_daily_accuracy(spark, replay, awkward_dir, output):
    students_path = table_path(awkward_dir, "students")
    replay(
        "forecasts",
        partial(forecasts.start_daily_accuracy, students_path=students_path),
    )
    daily_accuracy = forecasts.read_daily_accuracy(spark, output)
    assert_matches_definition(
        daily_accuracy, awkward_dir, "stream_daily_forecast_accuracy"
    )


def test_students_are_counted_only_in_current_school(
    spark, replay, awkward_dir, output
):
    students_path = table_path(awkward_dir, "students")
    replay(
        "student_changes",
        partial(schools.start_school_outcomes, students_path=students_path),
    )
    counts = schools.read_school_outcomes(spark, output, students_path)
    assert_matches_definition(counts, awkward_dir, "stream_school_outcomes")


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, tmp_path, output):
    write_rows(
        tmp_path / "in" / "0.parquet", "score_requests", [{"request_id": 1}] * 5000
    )
    deduplicated = deduplicate_stream(
        read_stream_with_schema(spark, str(tmp_path / "in"), "score_requests"),
        "request_id",
    )
    output_rows = []
    query = start_stream(
        deduplicated, lambda batch, _: output_rows.extend(batch.collect()), output
    )
    query.awaitTermination()
    assert [row.request_id for row in output_rows] == [1]
    assert "partial_first" in get_query_plan(query).partition("Exchange")[2]


def test_running_stream_updates_output_as_files_arrive(spark, tmp_path, output):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    query = deliveries.start_outcome_shares(
        spark, str(input_dir), output, interval="100 milliseconds"
    )
    try:
        for file_id, target in enumerate(["Dropout", "Graduate"], start=1):
            rows = make_student_lines(
                [HEADER, line_text(student_id=1, target=target)], file_id
            )
            write_rows(tmp_path / "upload.parquet", "student_lines", rows)
            (tmp_path / "upload.parquet").rename(input_dir / f"{file_id}.parquet")
            query.processAllAvailable()
            shares = deliveries.read_outcome_shares(spark, output).collect()
            assert [row.percentage for row in shares] == [100 / file_id] * file_id
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_failed_publish_leaves_previous_version_readable(spark, output):
    published = DoubleBufferedOutput(spark, output)
    for num_rows in (1, 2, 3):
        with published.replacing() as staging_dir:
            write_table(spark.range(num_rows), staging_dir)
        with pytest.raises(
            PySparkException, match="stopped"
        ), published.replacing() as staging_dir:
            write_table(
                spark.range(1).select(F.raise_error("stopped").cast("bigint")),
                staging_dir,
            )
        assert spark.read.parquet(published.current()).count() == num_rows


def test_hot_key_is_aggregated_before_student_join(
    spark, tmp_path, output, monkeypatch
):
    def spy_with_outcomes(batch, students):
        join_input_counts.append(batch.count())
        return with_outcomes(batch, students)

    join_input_counts = []
    monkeypatch.setattr(forecasts, "with_outcomes", spy_with_outcomes)
    forecast = {
        "student_id": 7,
        "forecaster": "tutor",
        "predicted": "Dropout",
        "made_at": hours_after_start(1),
    }
    data_dir = write_tables(
        tmp_path / "in",
        students=[{"student_id": 7, "target": "Dropout"}],
        forecasts=[
            forecast | {"forecast_id": forecast_id} for forecast_id in range(5000)
        ],
    )
    forecasts_path, students_path = (
        table_path(data_dir, name) for name in ("forecasts", "students")
    )
    forecasts.start_daily_accuracy(
        spark, forecasts_path, output, students_path
    ).awaitTermination()
    assert (
        join_input_counts == [1]
        and forecasts.read_daily_accuracy(spark, output).first().pairs == 5000
    )


def test_text_files_with_different_schemas_are_ingested_exactly_once(
    spark, tmp_path, output
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    input_files = {
        "week [1] a.csv": f"{HEADER}\n{line_text(student_id=1, target='Dropout')}\n",
        "empty.csv": "",
        "week 2.csv": f"target;{';'.join(FEATURES)}\nGraduate;120;19;12;13\nGraduate;1;2;3;4\n",
    }
    for name, text in input_files.items():
        (input_dir / name).write_text(text)
        query = deliveries.start_outcome_shares(
            spark, str(input_dir), output, file_format="text"
        )
        query.awaitTermination()
    shares = deliveries.read_outcome_shares(spark, output).select("target", "count")
    assert dict(shares.collect()) == {"Dropout": 1, "Graduate": 2}
