"""Tests for decontamination against a brute-force comparison of all document-item pairs."""

from pyspark.sql import functions as F

from tassel.llm import decontamination, queries
from tassel.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tassel.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    brute_force_contamination,
    generate_text,
    read_texts,
    table,
)


def benchmark(spark, rows):
    return create_local_df(spark, list(rows), "item_id bigint, text string")


def test_finds_items_across_document_sizes_even_with_saturated_bitmap(
    spark, monkeypatch
):
    items = {
        item_id: generate_text(item_id, size)
        for item_id, size in enumerate([3, 5, 9, 14, 40, 90, 400])
    }
    items |= {10: None, 11: "", 12: "..."}
    texts = dict(enumerate([*EDGE_CASE_TEXTS, items[0]]))
    for size in (1, 50, 2000, 20_000):
        for item in list(items.values())[:7]:
            reformatted = item.upper().replace(" ", "!! ")
            for variant in (
                item,
                reformatted,
                replace_random_words(item, 1, 1),
                replace_random_words(item, 2, 3),
            ):
                texts[len(texts)] = (
                    f"{generate_text(1000 + len(texts), size)} {variant} the end"
                )
    expected = brute_force_contamination(texts, items)
    for max_cells in (decontamination.MAX_BITMAP_CELLS, 1):
        monkeypatch.setattr(decontamination, "MAX_BITMAP_CELLS", max_cells)
        leaks = find_leaks(
            table(spark, texts), benchmark(spark, items.items())
        ).collect()
        assert {row.doc_id: {row.item_id: row.containment} for row in leaks} == expected


def test_finds_items_shorter_than_a_shingle(spark):
    items = {size: generate_text(size, size) for size in range(1, 5)}
    texts = {
        size: f"{generate_text(10, 3000)} {item.upper()} the end"
        for size, item in items.items()
    }
    texts |= {5: f"{items[2]} too", 6: items[3], 7: items[4].replace(" ", " apart ", 1)}
    docs = table(spark, texts)
    benchmark_df = benchmark(spark, items.items())
    leaks = sorted(map(tuple, find_leaks(docs, benchmark_df).collect()))
    assert leaks == [
        (doc_id, item_id, 1, 1.0)
        for doc_id, item_id in enumerate([1, 2, 3, 4, 2, 3], 1)
    ]
    assert set(collect_by_doc_id(drop_contaminated(docs, benchmark_df))) == {7}


def test_counts_all_items_when_document_contains_entire_benchmark(spark):
    items = {item_id: generate_text(item_id, 30) for item_id in range(5000)}
    docs = table(spark, {1: "\n".join(items.values())})
    assert (
        flag_contaminated(docs, benchmark(spark, items.items())).first().n_items == 5000
    )


def test_shared_instruction_generates_no_candidates(spark, monkeypatch):
    instruction = generate_text(999, 30)
    items = {
        item_id: f"{instruction} {generate_text(item_id, 20)}" for item_id in range(200)
    }
    texts = {
        doc_id: f"{generate_text(1000 + doc_id, 40)} {instruction}"
        for doc_id in range(300)
    }
    texts[300] = f"{generate_text(2000, 5000)} {items[7]}"
    candidate_counts = []
    original_verify = decontamination._verified

    def spy_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(decontamination, "_verified", spy_verify)
    leaks = find_leaks(table(spark, texts), benchmark(spark, items.items())).collect()
    assert [(row.doc_id, row.item_id) for row in leaks] == [(300, 7)]
    assert candidate_counts == [1]


def test_finds_items_dominated_by_shared_instruction(spark):
    instruction = generate_text(999, 60)
    items = {
        item_id: f"{instruction} {generate_text(item_id, 1 + item_id)}"
        for item_id in range(30)
    }
    excerpts = [instruction, *(" ".join(item.split()[:-4]) for item in items.values())]
    texts = {
        i: f"{generate_text(1000 + i, 1 + 300 * i)} {excerpt}"
        for i, excerpt in enumerate(excerpts)
    }
    leaks = find_leaks(table(spark, texts), benchmark(spark, items.items())).collect()
    assert {(row.doc_id, row.item_id): row.containment for row in leaks} == {
        (doc_id, item_id): containment
        for doc_id, matches in brute_force_contamination(texts, items).items()
        for item_id, containment in matches.items()
    }


def test_signature_length_decreases_with_item_size(spark):
    length_col = ContainmentSearch().document_signature_length(F.lit(13), F.col("id"))
    lengths = [row[0] for row in spark.range(9).select(length_col).collect()]
    assert (
        lengths == sorted(lengths, reverse=True)
        and lengths[0] == 2**14
        and lengths[8] < 1200
    )


def test_duplicate_rows_ties_and_null_ids(spark):
    item_a = generate_text(1, 20)
    item_b = generate_text(2, 20)
    benchmark_df = benchmark(
        spark, [(7, item_a), (4, item_a), (5, item_b), (None, generate_text(3, 20))]
    )
    rows = [
        (1, f"{item_a} {item_b}"),
        (2, generate_text(3, 20)),
        (2, generate_text(3, 20)),
        (None, item_a),
        (3, "clean"),
    ]
    docs = table(spark, rows)
    flags = flag_contaminated(docs, benchmark_df).collect()
    assert len(flags) == 5 and {row.doc_id: tuple(row[1:]) for row in flags} == {
        1: (True, 3, 4, 1.0),
        2: (True, 1, None, 1.0),
        3: (False, 0, None, 0.0),
        None: (False, 0, None, 0.0),
    }
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and set(collect_by_doc_id(clean_df)) == {
        3,
        None,
    }


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = brute_force_contamination(
        read_texts(sample_dir), read_texts(sample_dir, "benchmark")
    )
    flagged = collect_by_doc_id(
        queries.benchmark_leaks(spark, sample_dir).where("contaminated")
    )
    assert expected and {doc_id: row.n_items for doc_id, row in flagged.items()} == {
        doc_id: len(items) for doc_id, items in expected.items()
    }


def test_empty_tables(spark):
    assert (
        flag_contaminated(table(spark, []), benchmark(spark, [(1, "a b")])).collect()
        == []
    )
    assert (
        drop_contaminated(table(spark, {1: "a b"}), benchmark(spark, [])).count() == 1
    )
