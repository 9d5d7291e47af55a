"""Read and write token ids, compressed with a static range asymmetric numeral system (rANS).

A token directory contains:

- ``blocks/``: Parquet files whose rows, read in filename order, are blocks of consecutive
  documents. Each block stores its document ids and lengths, its global token offset, the state of
  its interleaved lanes, its encoded words, and CRC-32 checksums of the encoded data and the ids.
- ``manifest.json``: the totals and the frequency table shared by all blocks. It is written last,
  so a directory without it is incomplete.

Blocks can be decoded independently, in parallel or sequentially.
"""

import hashlib
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tassel.functions.columns import constant_array
from tassel.llm.frames import total_text_bytes, select_texts
from tassel.llm.kernels import rans, token_blocks
from tassel.llm.workspace import LARGE_ROW_OPTIONS, settled
from tassel.operators.ordering import MAX_ORDERED_FILES
from tassel.sources import folders

FORMAT = "interleaved-rans-1"
SHARD_TEXT_BYTES = 128 * 2**20


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0
) -> dict:
    """Tokenise all texts, append ``end_id`` to each, and write them sorted by ``doc_id``.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` JSON file. ``path`` must not already contain
    token files. A null or empty text yields only ``end_id``. Every row is written: null ids sort
    first, and rows sharing an id are ordered by text. Returns the manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_limit = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    id_type = "<u2" if id_limit <= 2**16 else "<u4"

    tokenise = partial(
        token_blocks.tokenise,
        definition=spark.sparkContext.broadcast(tokenizer_json),
        end_id=end_id,
        id_type=id_type,
    )
    # Range partition boundaries are sampled, so checkpoint the blocks before counting them.
    raw_blocks = settled(
        _partition_into_shards(select_texts(docs))
        .mapInArrow(tokenise, token_blocks.PLAIN_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
    )
    counts = _count_token_ids(raw_blocks, id_limit, id_type)
    frequencies = rans.scaled_frequencies(counts)
    compress = partial(
        token_blocks.compress,
        frequencies=spark.sparkContext.broadcast(frequencies),
        id_type=id_type,
    )
    encoded_blocks = _with_global_start(raw_blocks).mapInArrow(
        compress, token_blocks.CODED_SCHEMA
    )
    encoded_blocks.write.options(**LARGE_ROW_OPTIONS).parquet(
        f"{path}/blocks", compression="none"
    )

    manifest = {
        "format": FORMAT,
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "end_id": end_id,
        "n_tokens": int(counts.sum()),
        "frequencies": frequencies.tolist(),
    }
    folders.write_document(spark, f"{path}/manifest.json", manifest)
    return manifest


def read_token_files(spark: SparkSession, path: str, from_token: int = 0) -> DataFrame:
    """Return doc_id, start, n_tokens and ids (little-endian uint32) for each document.

    ``start`` is the document's global token offset. Pass ``from_token`` to resume: documents that
    end before it are skipped, and blocks that end before it are not decoded. A corrupt block fails
    the read.
    """
    manifest = folders.read_document(spark, f"{path}/manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} has the format {manifest['format']}, not {FORMAT}")
    frequencies = spark.sparkContext.broadcast(
        np.array(manifest["frequencies"], np.int64)
    )
    in_range = F.col("start") + F.col("n_tokens") > from_token
    blocks = (
        spark.read.schema(token_blocks.CODED_SCHEMA)
        .parquet(f"{path}/blocks")
        .where(in_range)
    )
    decompress = partial(token_blocks.decompress, frequencies=frequencies)
    return blocks.mapInArrow(decompress, token_blocks.DOCUMENT_SCHEMA).where(in_range)


def _partition_into_shards(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by doc_id, using a multiple of the core count up to the file cap."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    waves = total_text_bytes(texts) // (cores * SHARD_TEXT_BYTES) + 1
    shards = texts.repartitionByRange(min(cores * waves, MAX_ORDERED_FILES), "doc_id")
    return shards.sortWithinPartitions("doc_id", "text")


def _count_token_ids(raw_blocks: DataFrame, id_limit: int, id_type: str) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""
    count_ids = partial(token_blocks.count_ids, id_limit=id_limit, id_type=id_type)
    partial_counts = raw_blocks.select("ids").mapInArrow(
        count_ids, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(id_limit, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _with_global_start(raw_blocks: DataFrame) -> DataFrame:
    """Convert each block's ``start`` to a global offset, collecting only one total per shard."""
    shard_sizes = dict(raw_blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())
    offsets = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    shard_offset = constant_array(list(offsets), "bigint")[F.col("shard")]
    return raw_blocks.withColumn("start", F.col("start") + shard_offset).drop("shard")
