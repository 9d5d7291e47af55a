"""Tests for the text operator CLI and the serialization of task code for executors."""

import inspect
import pkgutil
import subprocess
import sys
from importlib import import_module

import pytest
from pyspark import cloudpickle

from tassel.llm import cli, kernels
from tassel.llm.tables import BPE_TOKENIZER_FILE, tokenizer_file
from tassel.llm.token_files import read_token_files
from tests.llm.support import collect_by_doc_id, brute_force_contamination, read_texts


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_each_option_is_a_parameter_of_its_operator(name):
    _, operator, options = cli.COMMANDS[name]
    assert set(options) <= set(inspect.signature(operator).parameters)


def test_commands_can_be_chained_via_output_directories(spark, tiny_dir, tmp_path):
    documents_path, benchmark_path = (
        f"{tiny_dir}/{name}.parquet" for name in ("documents", "benchmark")
    )
    clean_dir = str(tmp_path / "safe")
    tokens_dir = str(tmp_path / "tokens")
    tokenizer_path = tokenizer_file(BPE_TOKENIZER_FILE)
    cli.main(
        [
            "decontaminate",
            "--input",
            documents_path,
            "--output",
            clean_dir,
            "--benchmark",
            benchmark_path,
        ]
    )
    cli.main(
        [
            "token-files",
            "--input",
            clean_dir,
            "--output",
            tokens_dir,
            "--tokenizer-file",
            tokenizer_path,
        ]
    )
    texts = read_texts(tiny_dir)
    contaminated = brute_force_contamination(texts, read_texts(tiny_dir, "benchmark"))
    assert set(collect_by_doc_id(read_token_files(spark, tokens_dir))) == set(
        texts
    ) - set(contaminated)


def test_kernels_unpickle_without_importing_package(tmp_path):
    modules = pkgutil.iter_modules(kernels.__path__, f"{kernels.__name__}.")
    payload = cloudpickle.dumps([import_module(module.name) for module in modules])
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tassel' not in sys.modules"
    command = [sys.executable, "-c", script]
    subprocess.run(command, input=payload, cwd=tmp_path, check=True, timeout=120)
