"""Tests that each corpus pipeline stage is applied and clean documents pass through unchanged."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tassel.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    SCHEMAS,
    read_table,
    tokenizer_file,
)
from tassel.llm.workspace import Workspace
from tassel.runtime import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
)

BENCHMARK_ITEM = generate_text(1, 30)
FOOTER = "\n".join(generate_text(seed, 8) for seed in (2, 3, 4))
TEXTS = {
    1: f"{generate_text(11, 200)}\n{FOOTER}",
    2: f"Sign in\n{generate_text(12, 200)}\n{FOOTER}",
    3: " | ".join(generate_text(13, 200).split()),
    4: f"{generate_text(11, 200)}\n{FOOTER}",
    5: replace_random_words(generate_text(12, 200), 1, 1),
    6: f"{generate_text(16, 900)} {BENCHMARK_ITEM}",
    7: generate_text(17, 30_000),
    None: generate_text(18, 60),
    **dict(enumerate(EDGE_CASE_TEXTS, start=100)),
}


def write_tables(spark, output_dir, texts) -> str:
    documents = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    for name, rows in (("documents", documents), ("benchmark", [(1, BENCHMARK_ITEM)])):
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, TEXTS)
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    docs = read_table(spark, data_dir, "documents").withColumns(extra_columns)
    docs = docs.union(docs.where("doc_id = 7"))
    expected_ids_by_stage = [
        {1, 2, 4, 5, 6, 7},
        {1, 2, 5, 6, 7},
        {1, 2, 6, 7},
        {1, 2, 7},
    ]
    with Workspace(spark, "test") as workspace:
        for (_, stage), expected_ids in zip(
            corpus_pipeline.STAGES, expected_ids_by_stage
        ):
            output_df = workspace.store(stage(spark, docs, data_dir))
            rows = output_df.collect()
            assert (
                output_df.dtypes == docs.dtypes and len(rows) == len(expected_ids) + 2
            )
            assert {row.doc_id for row in rows} == {*expected_ids, None}
            assert all(
                row.n_chars == len(row.text) and row[5:] == CONFLICTING_COLUMN_NAMES
                for row in rows
            )
            docs = output_df


def test_run_encodes_cleaned_texts(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, TEXTS)).collect()
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )
    cleaned_texts = {
        1: TEXTS[1],
        2: generate_text(12, 200),
        7: TEXTS[7],
        None: TEXTS[None],
    }
    assert {row.doc_id: row.ids for row in result} == {
        doc_id: tokenizer.encode(text) for doc_id, text in cleaned_texts.items()
    }


def test_run_on_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).collect() == []


def test_workspace_removes_only_its_own_directory_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), Workspace(spark, "doomed") as workspace:
        assert workspace.store(spark.range(3)).count() == 3 and list(
            checkpoint_dir.glob("doomed-*")
        )
        raise ZeroDivisionError
    assert not list(checkpoint_dir.glob("doomed-*")) and existing_paths <= set(
        checkpoint_dir.iterdir()
    )
