"""CLI for the text operators. Each command reads a Parquet table and writes a new directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tassel.llm import sentence_pieces
from tassel.llm.chat import expand_replies
from tassel.llm.decontamination import drop_contaminated
from tassel.llm.jaccard_join import drop_near_duplicates
from tassel.llm.line_dedup import drop_repeated_lines
from tassel.llm.paragraph_dedup import dedup_paragraphs
from tassel.llm.quality import keep_quality
from tassel.llm.suffix_dedup import dedup_substrings
from tassel.llm.token_files import write_token_files
from tassel.llm.toxicity import fit_toxicity, score_toxicity
from tassel.runtime import build_session

TABLE_OPTIONS = {
    "benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "labels": {"help": "a Parquet table of doc_id and toxic, for any of the documents"},
}
FILE_OPTIONS = {
    "model_file": {"required": True, "help": "a SentencePiece BPE model"},
    "tokenizer_file": {
        "required": True,
        "help": "a definition of the tokenizers library",
    },
}


def _fit_and_score_toxicity(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    return score_toxicity(docs, fit_toxicity(docs, labels))


# Command name -> (help text, operator, option names).
COMMANDS: dict[str, tuple[str, Callable, Sequence[str]]] = {
    "quality": ("drop failing lines and documents", keep_quality, []),
    "dedup-lines": ("drop repeats of three consecutive lines", drop_repeated_lines, []),
    "dedup-documents": (
        "keep one of each group of near copies",
        drop_near_duplicates,
        [],
    ),
    "dedup-paragraphs": (
        "cut out nearly repeated paragraphs and passages",
        dedup_paragraphs,
        [],
    ),
    "dedup-bytes": ("cut out repeated strings of 100 bytes", dedup_substrings, []),
    "decontaminate": (
        "drop documents with benchmark items",
        drop_contaminated,
        ["benchmark"],
    ),
    "toxicity": ("learn and give toxicity scores", _fit_and_score_toxicity, ["labels"]),
    "chat": ("make each assistant turn a training example", expand_replies, []),
    "encode": ("give SentencePiece ids", sentence_pieces.encode, ["model_file"]),
    "token-files": (
        "write compressed token ids",
        write_token_files,
        ["tokenizer_file"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    options = vars(build_parser().parse_args(argv))
    operator = options.pop("operator")
    output_path = options.pop("output")
    spark = build_session("tassel-text")
    input_df = spark.read.parquet(options.pop("input"))
    for name in filter(options.get, TABLE_OPTIONS):
        options[name] = spark.read.parquet(options[name])
    if operator is write_token_files:
        operator(input_df, output_path, **options)
    else:
        operator(input_df, **options).write.parquet(output_path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = argparse.ArgumentParser(
        "python -m tassel.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (help_text, operator, options) in COMMANDS.items():
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument(
            "--input", required=True, help="a Parquet table of documents or turns"
        )
        command.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for option in options:
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(flag, **(TABLE_OPTIONS | FILE_OPTIONS)[option])
        command.set_defaults(operator=operator)
    return parser
