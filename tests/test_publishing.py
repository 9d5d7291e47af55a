"""Tests for the files written by the report and export jobs."""

import json
import math

import pyarrow.parquet as pq
import pytest

from tassel.jobs import exports
from tassel.jobs.dashboard import publish_charts
from tassel.jobs.reports import REPORTS, publish_reports
from tassel.operators import partitioning
from tassel.plans import charts
from tassel.schema import FEATURES
from tassel.sources import sinks
from tassel.sources.tables import read_students
from tests.support.compare import assert_same_rows, read_json_lines, nulls_first_key
from tests.support.plans import settings
from tests.support.tables import read_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def students(spark, awkward_dir):
    return read_students(spark, awkward_dir)


@pytest.fixture
def large_summaries(monkeypatch):
    """Force a distributed sort by treating every summary as too large for a single task."""
    monkeypatch.setattr(partitioning, "MAX_GROUP_ROWS", 0)


def assert_ascending(records, keys):
    sort_keys = [[nulls_first_key(record[key]) for key in keys] for record in records]
    assert sort_keys and sort_keys == sorted(sort_keys)


@pytest.mark.usefixtures("large_summaries")
def test_reports_are_sorted_by_key_and_overwritten_on_rerun(spark, students, tmp_path):
    publish_reports(students.limit(3), str(tmp_path))
    with settings(spark, NO_COALESCE_CONF):
        publish_reports(students, str(tmp_path))
    assert sorted(report_dir.name for report_dir in tmp_path.iterdir()) == sorted(
        REPORTS
    )
    assert len(list((tmp_path / "sem1_grade").glob("part-*"))) > 1
    for name in ("previous_grade", "sem1_grade", "gender", "marital_status"):
        records = read_json_lines(tmp_path / name)
        assert_ascending(records, list(records[0])[:-1])
        assert sum(record["count"] for record in records) == students.count()
    pairs = read_json_lines(tmp_path / "correlation")
    assert len(pairs) == 120 and list(pairs[0]) == [
        "feature1",
        "feature2",
        "correlation",
    ]
    assert len(read_json_lines(tmp_path / "admission_vs_sem1")) == students.count()


@pytest.mark.usefixtures("large_summaries")
def test_chart_tables_are_sorted_and_include_all_metrics(spark, students, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        publish_charts(students, str(tmp_path))
    chart_dirs = sorted(tmp_path.iterdir())
    assert [int(chart_dir.name[:2]) for chart_dir in chart_dirs] == list(range(1, 14))
    for chart_dir in chart_dirs:
        records = read_json_lines(chart_dir)
        fields = list(records[0])
        assert_ascending(records, fields[:2] if "measure" in fields else fields[:1])
        if "dropout_rate" in fields:
            assert "total_count" in fields and {"dropout", "dropout_count"} & set(
                fields
            )
        if "median" in fields:
            assert fields[-5:] == ["min", "q1", "median", "q3", "max"]


def test_json_export_round_trips_source_values(students, awkward_dir, tmp_path):
    def to_json_value(value):
        return (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    expected = {
        row["student_id"]: [
            (json_field, to_json_value(row[column]))
            for column, json_field in exports.DASHBOARD_FIELDS.items()
            if row[column] is not None
        ]
        for row in read_rows(awkward_dir, "students")
    }
    exports.export_students_json(students.limit(5), str(tmp_path))
    returned = exports.export_students_json(students, str(tmp_path)).collect()
    written = read_json_lines(tmp_path / "students_json")
    assert len(written) == len(returned) == len(expected)
    assert {record["StudentId"]: list(record.items()) for record in written} == expected
    assert {
        row.student_id: list(json.loads(row.json).items()) for row in returned
    } == expected
    assert all(row.members == len(expected[row.student_id]) for row in returned)


def test_roster_preserves_sort_order_across_part_files(spark, students, tmp_path):
    exports.write_dropout_roster(students, str(tmp_path))
    with settings(spark, NO_COALESCE_CONF):
        roster_df = exports.write_dropout_roster(students, str(tmp_path))
    part_files = sorted((tmp_path / "dropout_roster").glob("part-*"))
    positions = [
        position
        for path in part_files
        for position in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(part_files) > 1 and positions == list(range(1, roster_df.count() + 1))


def test_example_splits_contain_feature_vectors_and_cover_all_students(
    spark, students, tmp_path
):
    exports.write_example_split(students, str(tmp_path))
    counts = json.loads((tmp_path / "split_counts.json").read_text())
    split_dfs = {
        split: spark.read.parquet(f"{tmp_path}/examples/split={split}")
        for split in counts
    }
    assert counts == {split: df.count() for split, df in split_dfs.items()}
    assert sum(counts.values()) == students.count() and min(counts.values()) > 0
    for row in split_dfs["train"].union(split_dfs["test"]).collect():
        assert row.features.tolist() == [row[name] for name in FEATURES]


@pytest.mark.parametrize(
    "write", [sinks.write_json, sinks.write_table, sinks.write_lines]
)
def test_sinks_refuse_to_overwrite_unrelated_files(students, tmp_path, write):
    (tmp_path / "thesis.txt").write_text("kept")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            write(students.select("target"), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "kept"


@pytest.mark.parametrize(
    ("publish", "scans"), [(publish_charts, 2), (publish_reports, 3)]
)
def test_publish_scans_input_expected_number_of_times(
    spark, students, tmp_path, publish, scans
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    publish(students.mapInArrow(count_rows, students.schema), str(tmp_path))
    assert rows_read.value == scans * students.count()


def test_shared_scan_charts_match_standalone_charts(students):
    for name, shared_scan_df in (
        charts.count_charts(students) | charts.outcome_charts(students)
    ).items():
        standalone_df = getattr(charts, name)(students)
        assert shared_scan_df.dtypes == standalone_df.dtypes
        assert_same_rows(shared_scan_df.collect(), standalone_df.collect())


def test_overwrite_check_detects_unrelated_file_in_large_directory(spark, tmp_path):
    for name in [
        *(f"part-{number:05d}" for number in range(12_000)),
        "thesis, final.tex",
    ]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match="thesis, final.tex"):
        sinks.check_safe_to_overwrite(spark, str(tmp_path))
