"""End-to-end tests for interrupting and resuming the full analysis pipeline."""

import json

import pytest

from tassel.jobs import full_run
from tassel.jobs.load import open_delivery
from tassel.models.classifiers import load_model, score_binary
from tassel.operators.metrics import accuracy
from tassel.plans.graduation import build_graduation_examples, get_test_rows
from tassel.plans.outcomes import ENTRY_FEATURES
from tassel.schema import OUTCOMES
from tassel.sources.tables import table_path
from tests.support.brute_force import filter_finite_rows, load_labelled_records
from tests.support.tables import read_rows

INTERRUPTED_STAGE = "graduation_forest"


def read_manifest(output_dir):
    return json.loads((output_dir / "manifest.json").read_text())


def get_file_mtimes(output_dir):
    stage_dirs = [
        output_dir / name
        for name in ("delivery", *full_run.STAGES)
        if name != INTERRUPTED_STAGE
    ]
    return {
        file: file.stat().st_mtime_ns
        for stage_dir in stage_dirs
        for file in stage_dir.rglob("*")
    }


@pytest.fixture(scope="module")
def stopped_run(spark, learnable_dir, tmp_path_factory):
    """Fail a stage just before commit; return the output path, its listing, manifest and mtimes."""
    output_dir = tmp_path_factory.mktemp("run")
    run_stage = full_run.STAGES[INTERRUPTED_STAGE]

    def run_then_fail(delivery, stage_dir):
        run_stage(delivery, stage_dir)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setitem(full_run.STAGES, INTERRUPTED_STAGE, run_then_fail)
        full_run.run_full_analysis(
            spark, table_path(learnable_dir, "student_lines"), str(output_dir)
        )
    return (
        output_dir,
        {path.name for path in output_dir.iterdir()},
        read_manifest(output_dir),
        get_file_mtimes(output_dir),
    )


@pytest.fixture(scope="module")
def manifest(spark, learnable_dir, stopped_run):
    input_path = table_path(learnable_dir, "student_lines")
    return full_run.run_full_analysis(spark, input_path, str(stopped_run[0])).collect()


def test_failed_stage_has_no_output_or_manifest_entry(stopped_run):
    _, output_names, entries, _ = stopped_run
    completed_stages = [
        stage for stage in full_run.STAGES if stage != INTERRUPTED_STAGE
    ]
    assert (
        INTERRUPTED_STAGE not in output_names and set(completed_stages) <= output_names
    )
    assert [entry["stage"] for entry in entries] == completed_stages


def test_resume_does_not_rewrite_completed_stages(stopped_run, manifest):
    output_dir, *_, original_mtimes = stopped_run
    assert get_file_mtimes(output_dir) == original_mtimes
    assert read_manifest(output_dir) == [row.asDict() for row in manifest]


def test_manifest_records_row_counts_per_stage(learnable_dir, manifest):
    records = load_labelled_records(learnable_dir)
    lines = [
        row for row in read_rows(learnable_dir, "student_lines") if row["line_no"] > 1
    ]
    num_data_lines = sum(line["line_text"] != "" for line in lines)
    multiclass_df = filter_finite_rows(
        records[records.target.isin(OUTCOMES)], ENTRY_FEATURES
    )
    assert [row.stage for row in manifest] == list(full_run.STAGES)
    for row, used_df in zip(
        manifest, [records] * 2 + [multiclass_df] + [filter_finite_rows(records)] * 4
    ):
        assert (row.used_rows, row.unused_rows) == (
            len(used_df),
            num_data_lines - len(used_df),
        )
        assert row.test_rows == (None if used_df is records else used_df.is_test.sum())
        assert (row.accuracy is None) == (used_df is records)


def test_manifest_accuracy_matches_saved_models(spark, stopped_run, manifest):
    output_dir = stopped_run[0]
    test_df = get_test_rows(
        build_graduation_examples(
            open_delivery(spark, f"{output_dir}/delivery").records
        )
    )
    for row in manifest[3:]:
        scored_df = score_binary(load_model(f"{output_dir}/{row.stage}/model"), test_df)
        assert accuracy(scored_df).first()[0] == row.accuracy


def test_resume_rejects_different_input(spark, sample_dir, stopped_run):
    other_input_path = table_path(sample_dir, "student_lines")
    with pytest.raises(ValueError, match="use a new output folder"):
        full_run.run_full_analysis(spark, other_input_path, str(stopped_run[0]))
