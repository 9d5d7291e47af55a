"""Tests for the student register and live report with late, duplicate and interrupted batches."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tassel.jobs.live_report import LiveOutcomeReport, run_dropout_report_refresh
from tassel.jobs.register import StudentRegister, run_monthly_merges
from tassel.sources import bucketed, folders
from tassel.sources.tables import read_students, read_table, table_path
from tassel.sources.versions import VersionedOutput
from tests.support.compare import assert_matches_definition, assert_same_rows
from tests.support.plans import get_final_plan, settings
from tests.support.tables import make_change_record, create_table_df, write_tables


@pytest.fixture(scope="module")
def students(spark, awkward_dir):
    return read_students(spark, awkward_dir)


@pytest.fixture(scope="module")
def deliveries(spark, awkward_dir):
    """Split all changes into overlapping or empty batches, starting with the newest changes."""
    changes = read_table(spark, awkward_dir, "student_changes")
    hour = F.hour("changed_at")
    return [
        changes.where(predicate)
        for predicate in (hour > 8, hour < 3, hour > 20, hour.between(2, 9))
    ]


@pytest.fixture
def stop_before_completion(monkeypatch):
    def inject_failure():
        def fail_write(*_):
            raise OSError("stopped")

        monkeypatch.setattr(folders, "write_document", fail_write)
        return monkeypatch

    return inject_failure


@pytest.mark.parametrize("rewrite_share", [0.0, 0.15, 10.0])
def test_register_handles_out_of_order_batches(
    spark, students, deliveries, awkward_dir, tmp_path, rewrite_share
):
    for batch in deliveries:
        register = StudentRegister(spark, str(tmp_path), rewrite_share)
        register.create_if_absent(students)
        register.merge(batch)
    assert_matches_definition(register.read(), awkward_dir, "students_upsert")


def test_small_batch_does_not_rewrite_register(spark, students, tmp_path):
    register = StudentRegister(spark, str(tmp_path))
    register.create_if_absent(students)
    register.merge(
        create_table_df(
            spark, "student_changes", [make_change_record(1, 7, at=5, op="delete")]
        )
    )
    assert len(list(tmp_path.glob("*/table"))) == 1
    assert register.read().count() == students.count() - 1


def test_only_newer_upsert_restores_deleted_student(spark, tmp_path):
    register = StudentRegister(spark, str(tmp_path))
    register.create_if_absent(
        create_table_df(spark, "students", [{"student_id": 1, "age": 18}])
    )
    steps = [
        (make_change_record(5, 1, at=5, op="delete"), []),
        (make_change_record(9, 1, at=4, age=19), []),
        (make_change_record(4, 1, at=5, age=20), []),
        (make_change_record(6, 1, at=5), [(1, None)]),
    ]
    for change, expected in steps:
        register.merge(create_table_df(spark, "student_changes", [change]))
        assert register.read().select("student_id", "age").collect() == expected


def test_failed_merge_leaves_register_readable_and_can_be_retried(
    spark, students, awkward_dir, tmp_path, stop_before_completion
):
    changes = read_table(spark, awkward_dir, "student_changes")
    register = StudentRegister(spark, str(tmp_path))
    register.create_if_absent(students)
    failure_patch = stop_before_completion()
    with pytest.raises(OSError, match="stopped"):
        register.merge(changes)
    failure_patch.undo()
    assert_same_rows(register.read().collect(), students.collect())
    register.merge(changes)
    assert_matches_definition(register.read(), awkward_dir, "students_upsert")


def test_reading_missing_register_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StudentRegister(spark, str(tmp_path)).read()


@pytest.mark.parametrize("consolidate_every", [50, 2])
def test_report_handles_out_of_order_batches(
    students, deliveries, awkward_dir, tmp_path, consolidate_every
):
    for batch in [*deliveries, deliveries[1]]:
        report = LiveOutcomeReport(
            students, F.col("school_id"), str(tmp_path), consolidate_every
        )
        report.create_if_absent()
        report.refresh(batch)
    assert_matches_definition(report.read(), awkward_dir, "stream_school_outcomes")


def test_failed_refresh_leaves_report_unchanged(
    students, deliveries, tmp_path, stop_before_completion
):
    report = LiveOutcomeReport(students, F.col("school_id"), str(tmp_path))
    report.create_if_absent()
    failure_patch = stop_before_completion()
    with pytest.raises(OSError, match="stopped"):
        report.refresh(deliveries[0])
    failure_patch.undo()
    report.refresh(deliveries[2])
    assert_same_rows(report.read().collect(), report.read(0).collect())


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    changes_path, students_path = (
        table_path(awkward_dir, name) for name in ("student_changes", "students")
    )
    for _ in range(2):
        result = run_dropout_report_refresh(
            spark, changes_path, str(tmp_path), students_path
        )
        assert_matches_definition(result, awkward_dir, "dropout_report_refresh")


def test_small_batches_are_appended_and_register_is_read_without_shuffle(
    spark, students, tmp_path
):
    register = StudentRegister(spark, str(tmp_path))
    register.create_if_absent(students)
    for i in (1, 2, 3):
        register.merge(
            create_table_df(spark, "student_changes", [make_change_record(i, i, at=5)])
        )
    assert [
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("*/patch")
    ] == [1, 1, 1]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_final_plan(register.read())
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_small_batch_reads_only_affected_buckets(spark, students, tmp_path):
    report = LiveOutcomeReport(students, F.col("school_id"), str(tmp_path))
    report.create_if_absent()
    # Corrupt every bucket that does not hold student 7, so the test fails without bucket pruning.
    for file in tmp_path.glob("*/table/part-*"):
        if 7 not in pq.read_table(file)["student_id"].to_pylist():
            file.write_bytes(b"unreadable")
    report.refresh(
        create_table_df(
            spark, "student_changes", [make_change_record(1, 7, at=5, op="delete")]
        )
    )
    assert report.read().agg(F.sum("total_count")).first()[0] == students.count() - 1


def test_replaying_logged_batch_leaves_register_and_log_unchanged(spark, tmp_path):
    register = StudentRegister(spark, str(tmp_path))
    initial_rows = [{"student_id": 1, "target": "Dropout"}, {"student_id": 2}]
    register.create_if_absent(create_table_df(spark, "students", initial_rows))
    january = [
        make_change_record(1, 1, 5, "delete"),
        make_change_record(2, 3, 5, target="Dropout"),
    ]
    january.append(make_change_record(3, 9, 5, "delete"))
    february = [
        make_change_record(4, 1, 4),
        make_change_record(5, 2, 6, target="Dropout"),
    ] * 2
    for month, changes in [(1, january), (2, february), (1, january)]:
        register.merge(
            create_table_df(spark, "student_changes", changes), date(2025, month, 1)
        )
    assert register.log().collect() == [
        (date(2025, 1, 1), 3, 0, 1, 1, 0, 1, 2, 1),
        (date(2025, 2, 1), 2, 1, 0, 0, 1, 0, 2, 2),
    ]
    with pytest.raises(ValueError, match="already been merged"):
        register.merge(
            create_table_df(spark, "student_changes", [make_change_record(6, 4, 7)]),
            date(2025, 1, 1),
        )


def test_backlog_batches_do_not_rescan_register(spark, tmp_path, monkeypatch):
    initial_rows = [{"student_id": student_id} for student_id in range(100)]
    backlog = [
        make_change_record(n, n, 5, "delete", received_at=datetime(2025, n, 9))
        for n in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path / "in", students=initial_rows, student_changes=backlog
    )
    original_merge = StudentRegister.merge

    def merge_and_corrupt(*args):
        original_merge(*args)
        # Corrupt the table so that any rescan fails.
        files = list(tmp_path.glob("register/*/table/part-*"))
        assert files
        for file in files:
            file.write_bytes(b"unreadable")

    monkeypatch.setattr(StudentRegister, "merge", merge_and_corrupt)
    changes_path, students_path = (
        table_path(data_dir, name) for name in ("student_changes", "students")
    )
    log = run_monthly_merges(spark, changes_path, str(tmp_path), students_path)
    assert log.select("deleted", "total_count").collect() == [(1, 99), (1, 98), (1, 97)]


@pytest.mark.parametrize("rewrite_share", [0.0, 10.0])
def test_backlog_merge_matches_sequential_merges_on_edge_cases(
    spark, tmp_path, rewrite_share
):
    initial_rows = [
        {"student_id": student_id, "target": "Dropout"}
        for student_id in (1, 2, 2, 3, 3, None)
    ]
    monthly_changes = [
        [
            make_change_record(1, 1, 5, "delete"),
            make_change_record(2, 7, 5),
            make_change_record(2, 7, 5),
            make_change_record(3, None, 5),
        ],
        [
            make_change_record(4, 1, 4),
            make_change_record(2, 7, 5),
            make_change_record(5, 2, 6, None) | {"change_id": None},
        ],
        [
            make_change_record(6, 1, 7, target="Dropout"),
            make_change_record(7, 7, 7, "delete"),
            make_change_record(8, None, 7),
        ],
    ]
    rows = [
        row | {"received_at": datetime(2025, n + 1, 9)}
        for n in range(3)
        for row in monthly_changes[n]
    ]
    backlog = create_table_df(spark, "student_changes", rows)
    backlog = backlog.withColumn(
        "month", F.trunc(F.col("received_at").cast("date"), "month")
    )
    bulk, sequential = (
        StudentRegister(spark, str(tmp_path / name), rewrite_share) for name in "ab"
    )
    for register in (bulk, sequential):
        register.create_if_absent(create_table_df(spark, "students", initial_rows))
    for batch in (backlog.limit(0), backlog):
        bulk.merge_months(batch)
    for month in (date(2025, n, 1) for n in (1, 2, 3)):
        sequential.merge(backlog.where(F.col("month") == month), month)
    # Student 3 is not in the backlog, but a later merge must still match it.
    for register in (bulk, sequential):
        register.merge(
            create_table_df(spark, "student_changes", [make_change_record(9, 3, 8)]),
            date(2025, 4, 1),
        )
    assert bulk.log().collect() == sequential.log().collect()
    assert bulk.log().select("changes", "stale").collect() == [
        (3, 0),
        (3, 2),
        (3, 0),
        (1, 0),
    ]
    assert_same_rows(bulk.read().collect(), sequential.read().collect())


def test_growing_register_is_rebucketed_without_count_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "BUCKET_ROWS", 1)
    monkeypatch.setattr(bucketed, "MIN_BUCKETS", 2)
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("A scan to count")
    )
    backlog = [make_change_record(i, i, 5) for i in range(1, 7)]
    backlog.append(
        make_change_record(7, 6, 6, "delete", received_at=datetime(2025, 2, 9))
    )
    data_dir = write_tables(
        tmp_path / "in", students=[{"student_id": 1}], student_changes=backlog
    )
    changes_path, students_path = (
        table_path(data_dir, name) for name in ("student_changes", "students")
    )
    for _ in range(2):
        log = run_monthly_merges(spark, changes_path, str(tmp_path), students_path)
        assert log.select("inserted", "deleted", "total_count").collect() == [
            (5, 0, 6),
            (0, 1, 5),
        ]
    latest_path = VersionedOutput(spark, f"{tmp_path}/register").path(2)
    layout = folders.read_document(spark, f"{latest_path}/layout.json")
    assert (layout["table_rows"], layout["buckets"]) == (6, 6)


def test_latest_version_lookup_avoids_listing_and_tolerates_corrupt_pointer(
    spark, tmp_path, monkeypatch
):
    versions = VersionedOutput(spark, str(tmp_path))
    for version in range(3):
        with versions.writing(version):
            pass
    with monkeypatch.context() as patch:
        patch.delattr(folders, "child_names")
        folders.write_document(spark, f"{tmp_path}/_LATEST", {"version": 1})
        assert versions.latest() == 2
    (tmp_path / "_LATEST").write_text("")
    assert versions.latest() == 2
