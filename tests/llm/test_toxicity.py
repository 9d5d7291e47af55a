"""Tests for the weakly supervised toxicity classifier, evaluated by held-out accuracy.

All abusive texts in this module are synthetic test data.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tassel.llm import frames, queries, toxicity
from tassel.llm.kernels.terms import ALL_TEXTS_TERM, count_terms
from tassel.llm.label_model import UNLABELLED, fit_label_model
from tassel.llm.toxicity import WeakSupervision, fit_toxicity, score_toxicity
from tassel.runtime import checkpoint_eagerly, create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text, table

KNOWN_INSULTS = ["idiot", "Worthless", "SCUM!!", "moron"]
SYNTHETIC_INSULTS = ["grok", "zarp", "blix", "Wump,"]


def make_toxic_corpus(sample_insults, size=600, first_id=0) -> dict[int, str]:
    """Build a corpus with words from ``sample_insults`` appended to every fifth document."""
    rng = random.Random(first_id)
    return {
        doc_id: " ".join(
            [
                generate_text(doc_id, 30),
                *(sample_insults(rng) if doc_id % 5 == 0 else []),
            ]
        )
        for doc_id in range(first_id, first_id + size)
    }


def assert_flags_toxic_texts(spark, model, texts):
    scores = collect_by_doc_id(score_toxicity(table(spark, texts), model))
    assert {doc_id for doc_id, row in scores.items() if row.predicted} == set(
        list(texts)[::5]
    )


def test_label_model_recovers_accuracies_and_correlated_labelling_function():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.7, 0.5, 0.6, 0.4, 0.5], [0.01, 0.05, 0.02, 0.1, 0.01]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(is_toxic)) < 0.01)])
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(
        patterns, counts, np.full(len(counts), UNLABELLED), np.ones(6, bool)
    )
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracy == pytest.approx(
        [is_toxic[vote_mask].mean() for vote_mask in votes.T], abs=0.05
    )
    child = 5 if model.parent[5] == 3 else 3
    assert model.parent[child] == 8 - child and model.correlation[child] > 0.9
    assert ((model.posterior[inverse] > 0.5) == is_toxic).mean() > 0.94


def test_batch_term_counts_are_ordered_by_length_and_toxicity():
    rows = [
        ("bb cc a", 1),
        (None, 0.5),
        ("", 0),
        ("A blixes BB", 0.25),
        ("bb cc a", 1),
        ("z", 0),
    ]
    (counts,) = count_terms(
        [pa.record_batch(dict(zip(["text", "toxicity"], zip(*rows))))]
    )
    assert [tuple(row.values()) for row in counts.to_pylist()] == [
        (ALL_TEXTS_TERM, 2.75, 6),
        ("z", 0, 1),
        ("a", 2.25, 3),
        ("cc", 2, 2),
        ("bb", 2.25, 3),
        ("blixes", 0.25, 1),
        ("blixe*", 0.25, 1),
    ]


@pytest.mark.parametrize(
    "labelled_ids", [range(-1, 40), range(-2, 100)], ids=["some", "all"]
)
def test_labelled_and_unlabelled_texts_are_counted_once(
    spark, monkeypatch, labelled_ids
):
    texts = make_toxic_corpus(
        lambda rng: [*rng.sample(KNOWN_INSULTS, 3), "grok"], size=100
    )
    rows = [*texts.items(), (None, "thanks"), (5, texts[5]), (-1, None), (-2, "")]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in labelled_ids),
        (None, 1),
        (5, 1),
    ]
    row_counter = spark.sparkContext.accumulator(0)
    captured = {}
    original_select_terms = toxicity._select_terms

    def spy_count_terms(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield from count_terms([batch])

    def spy_select_terms(counts, *args):
        captured["counts"] = checkpoint_eagerly(counts)
        return original_select_terms(captured["counts"], *args)

    monkeypatch.setattr(toxicity, "count_terms", spy_count_terms)
    monkeypatch.setattr(toxicity, "_select_terms", spy_select_terms)
    model = fit_toxicity(
        table(spark, rows), create_local_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert row_counter.value == len(rows)
    counts = {row.term: (row.toxic, row.total) for row in captured["counts"].collect()}
    assert counts[ALL_TEXTS_TERM] == (pytest.approx(21, abs=0.5), len(rows))
    assert counts["grok"] == (pytest.approx(21, abs=0.5), 21)
    assert model.term_weights["grok"] > 0


def test_generalizes_beyond_labelling_functions_without_labels(spark):
    texts = make_toxic_corpus(lambda rng: [*rng.sample(KNOWN_INSULTS, 3), "grok"])
    model = fit_toxicity(table(spark, texts))
    assert_flags_toxic_texts(spark, model, texts)
    assert model.term_weights["grok"] > 1
    assert {voter.name: voter for voter in model.voters}["insults"].accuracy > 0.9


def test_learns_out_of_lexicon_terms_from_labels_despite_edge_case_rows(spark):
    def sample_insults(rng):
        return [rng.choice(KNOWN_INSULTS + SYNTHETIC_INSULTS)]

    texts = make_toxic_corpus(sample_insults, size=1500)
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], start=-50),
        (None, "idiot"),
        (1, texts[1]),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000)]
    labels += [(None, 1), (1001, None), (1002, 7), (5, 1), (10, 0), (99_999, 1)]
    model = fit_toxicity(
        table(spark, [*texts.items(), *edge_case_rows]),
        create_local_df(spark, labels, "doc_id bigint, toxic int"),
    )
    assert_flags_toxic_texts(
        spark, model, make_toxic_corpus(sample_insults, first_id=5000)
    )
    scores = score_toxicity(table(spark, edge_case_rows), model).collect()
    assert len(scores) == len(edge_case_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.doc_id for row in scores if row.predicted] == [None]


@pytest.mark.parametrize(
    "limit", [frames.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_small_model_selects_rare_insults_over_common_words(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)

    def make_corpus(size, first_id):
        texts = make_toxic_corpus(
            lambda rng: [rng.choice(KNOWN_INSULTS + SYNTHETIC_INSULTS)], size, first_id
        )
        return {
            doc_id: f"{generate_text(99_999, 200)} {text}"
            for doc_id, text in texts.items()
        }

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000)]
    model = fit_toxicity(
        table(spark, make_corpus(1500, 0)),
        create_local_df(spark, labels, "doc_id bigint, toxic int"),
        WeakSupervision(max_terms=20),
    )
    assert_flags_toxic_texts(spark, model, make_corpus(600, 5000))


def test_assigns_weights_to_all_informative_terms_in_large_vocabulary(spark):
    toxic_terms = [f"{i:04x}" for i in range(33_000)]
    texts = make_toxic_corpus(lambda rng: [*KNOWN_INSULTS, *toxic_terms], size=60)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    labels_df = create_local_df(spark, labels, "doc_id bigint, toxic int")
    assert not set(toxic_terms) - set(
        fit_toxicity(table(spark, texts), labels_df).term_weights
    )


def test_raises_when_max_terms_excludes_informative_terms(spark):
    docs = table(
        spark, make_toxic_corpus(lambda rng: KNOWN_INSULTS + SYNTHETIC_INSULTS)
    )
    with pytest.raises(ValueError, match="max_terms is 3"):
        fit_toxicity(docs, setup=WeakSupervision(max_terms=3))


def test_held_out_f1_score_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labelled_scores = [(row["toxic"], scores[row["doc_id"]]) for row in labels]
    y_true, y_pred = np.array(
        [(toxic, row.predicted) for toxic, row in labelled_scores if row.held_out]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9


def test_empty_table(spark):
    model = fit_toxicity(table(spark, []))
    assert score_toxicity(table(spark, []), model).collect() == []
    assert score_toxicity(table(spark, {1: "anything"}), model).first().predicted == 0
