"""Remove precomputed byte spans from documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.llm.frames import select_texts
from tassel.llm.kernels import cuts
from tassel.llm.workspace import settled


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the UTF-8 byte ranges ``start:end`` from the documents, joining on ``doc_id``.

    Returns doc_id, n_bytes, n_removed, n_spans, ``spans`` (the merged removed ranges) and ``kept``
    (the remaining bytes) per row. The ``spans`` input is materialized eagerly, so it can safely
    come from a temporary workspace.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    texts_with_spans = select_texts(docs).join(
        settled(spans_by_doc).hint("merge"), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(cuts.cut_spans, cuts.SCHEMA).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("start").cast("bigint").alias("n_spans"),
        F.arrays_zip("start", "end").alias("spans"),
        "kept",
    )
