"""Tests for the command-line interface."""

import inspect
import json
import re
from pathlib import Path

import pytest

from tassel import cli
from tassel.queries.catalog import all_queries
from tassel.sources.tables import table_path
from tests.support.compare import assert_matches_definition


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_arguments_match_job_signature(name):
    command = cli.COMMANDS[name]
    values = dict.fromkeys(command.options, "tree") | {"--month": "2025-01-01"}
    options = [token for flag in command.options for token in (flag, values[flag])]
    argv = [name, "--input", "a", "--output", "b", *options]
    arguments = vars(cli.build_parser().parse_args(argv))
    assert arguments.pop("run") is command.run
    assert {"spark", *arguments} == set(inspect.signature(command.run).parameters) - {
        "columns"
    }


def test_load_prints_line_counts(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "load",
            "--input",
            table_path(tiny_dir, "student_lines"),
            "--output",
            str(tmp_path),
        ]
    )
    printed_counts = json.loads(capsys.readouterr().out)
    assert printed_counts == json.loads((tmp_path / "line_counts.json").read_text())


def test_scoring_requires_only_saved_model_and_raw_rows(spark, tiny_dir, tmp_path):
    students_path, requests_path = (
        table_path(tiny_dir, name) for name in ("students", "score_requests")
    )
    cli.main(
        [
            "train-request-model",
            "--input",
            students_path,
            "--output",
            f"{tmp_path}/trained",
        ]
    )
    model_path = f"{tmp_path}/trained/model"
    cli.main(
        [
            "score-requests",
            "--input",
            requests_path,
            "--output",
            str(tmp_path),
            "--model",
            model_path,
        ]
    )
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert_matches_definition(scores, tiny_dir, "saved_model_scoring")


def test_query_prints_and_writes_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        ["query", "dropout_by_age", "--tables", tiny_dir, "--output", str(tmp_path)]
    )
    assert "dropout_rate" in capsys.readouterr().out
    output_df = spark.read.parquet(f"{tmp_path}/dropout_by_age")
    assert_matches_definition(output_df, tiny_dir, "dropout_by_age")


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "cohort_backtest: How well earlier cohorts" in capsys.readouterr().out


def test_catalog_doc_lists_every_query():
    catalog_doc = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert re.findall(r"^- \*\*`(\w+)`", catalog_doc, re.MULTILINE) == list(
        all_queries()
    )
