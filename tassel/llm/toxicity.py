"""Toxicity scoring with weak supervision.

1. Extract each text's terms: the patterns it matches, plus any of its words and stems that a voter
   (labelling function) can use.
2. Apply the lexicon and pattern voters. If labels are available, mine additional lexicons from
   them to detect abuse in languages without a hand-written lexicon.
3. Fit a generative label model on the votes for all texts. It estimates voter accuracies and
   correlations, and assigns each text a posterior label.
4. Count all words and stems against these labels, then fit a logistic regression to the labels,
   again over all texts, using every term with enough evidence as a feature.

A score depends only on the text.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import constant_array
from tassel.llm.frames import with_join_hint, select_texts, with_annotations
from tassel.llm.kernels.terms import (
    ALL_TEXTS_TERM,
    COUNT_SCHEMA,
    count_terms,
    number_terms,
    passing_terms,
)
from tassel.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from tassel.llm.voters import (
    DEFAULT_VOTERS,
    MINED_VOTERS,
    Voter,
    log_likelihood_ratio,
    mine_lexicons,
)
from tassel.llm.workspace import Workspace
from tassel.runtime import create_local_df

# Distinct vote combinations are collected to the driver; this limit caps them at a few million.
MAX_VOTERS = 22


@dataclass(frozen=True)
class WeakSupervision:
    """Configuration for the voters and the classifier trained on their votes."""

    voters: Sequence[Voter] = DEFAULT_VOTERS
    # If set, fitting fails when the classifier needs more terms. Terms are never truncated.
    max_terms: int | None = None
    # A term is selected as a feature if it multiplies the odds of a toxic posterior label by at
    # least ``min_lift``, with a log-likelihood ratio of at least ``min_evidence``.
    min_lift: float = 3.0
    min_evidence: float = 8.0
    # L2 penalty: the inverse variance of the normal prior on each weight.
    penalty: float = 0.1

    def is_telling(
        self, toxic: np.ndarray, total: np.ndarray, base_rate: float
    ) -> np.ndarray:
        """Return a mask of the terms selected as features, given their corpus-wide counts."""
        meets_min_lift = toxic * (1 - base_rate) >= self.min_lift * base_rate * (
            total - toxic
        )
        return meets_min_lift & (
            log_likelihood_ratio(toxic, total, base_rate) >= self.min_evidence
        )


class VoterReport(NamedTuple):
    name: str
    coverage: float
    accuracy: float
    depends_on: str
    correlation: float


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voter statistics estimated by the label model."""

    intercept: float
    term_weights: dict[str, float]
    pattern_weights: dict[str, float]
    voters: list[VoterReport]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    setup: WeakSupervision = WeakSupervision(),
) -> ToxicityModel:
    """Fit a model on all texts and on ``labels`` (doc_id, toxic), which may be sparse or absent.

    Labels with a null id or a value other than 0 or 1 are ignored; conflicts resolve to toxic.
    With no texts, or no evidence of toxicity, the model gives every text the same low score.
    """
    spark = docs.sparkSession
    voters = [*setup.voters, *MINED_VOTERS]
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"At most {MAX_VOTERS - len(MINED_VOTERS)} voters can be given"
        )
    patterns = [voter.pattern for voter in voters if voter.pattern]
    with Workspace(spark, "toxicity") as space:
        if labels is None:
            labels = create_local_df(spark, [], "doc_id bigint, toxic int")
        labels_by_doc = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id")
        gold_labels = space.store(
            labels_by_doc.agg(F.max("toxic").cast("int").alias("label"))
        )
        texts = _with_default_label(with_annotations(select_texts(docs), gold_labels))

        def extract_features(words: list[str]) -> tuple[DataFrame, Column]:
            terms = _with_terms(select_texts(docs), words, patterns, ["doc_id"])
            features_df = space.store(
                _with_default_label(
                    terms.join(with_join_hint(gold_labels), "doc_id", "left")
                )
            )
            return features_df, _vote_bitmask(
                features_df, words, patterns, setup.voters
            )

        seed_words = {word for voter in setup.voters for word in voter.words}
        labelled_df = texts.where(F.col("label") != UNLABELLED)
        labelled_counts = space.store(_word_counts(labelled_df, "label"))
        is_candidate = partial(
            _is_lexicon_candidate, base_rate=_toxic_base_rate(labelled_counts)
        )
        words = sorted(seed_words | _select_terms(labelled_counts, is_candidate, space))
        features_df, votes = extract_features(words)
        posteriors, label_model = _fit_posteriors(
            features_df.withColumn("votes", votes), voters
        )

        def join_posteriors(rows: DataFrame, votes: Column) -> DataFrame:
            return rows.withColumn("votes", votes).join(
                with_join_hint(posteriors), ["votes", "label"]
            )

        # A labelled text's posterior equals its label, so the labelled counts can be reused.
        unlabelled_df = texts.where(F.col("label") == UNLABELLED)
        soft_labelled_df = join_posteriors(
            _with_terms(unlabelled_df, words, patterns, ["text", "label"]), votes
        )
        counts = _merge_word_counts(
            _word_counts(soft_labelled_df, "posterior"), labelled_counts
        )
        is_informative = partial(setup.is_telling, base_rate=label_model.toxic_share)
        words = sorted({*words, *_select_terms(counts, is_informative, space)})
        train_df = join_posteriors(*extract_features(words))
        intercept, weights = _fit_classifier(
            train_df, len(words) + len(patterns), setup, space
        )

    voter_stats = zip(
        voters, label_model.coverage, label_model.accuracy, label_model.parent
    )
    return ToxicityModel(
        intercept,
        {word: weight for word, weight in zip(words, weights) if weight},
        {
            pattern: weight
            for pattern, weight in zip(patterns, weights[len(words) :])
            if weight
        },
        [
            VoterReport(
                voter.name, coverage, accuracy, voters[parent].name, correlation
            )
            for (voter, coverage, accuracy, parent), correlation in zip(
                voter_stats, label_model.correlation
            )
        ],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) for each row.

    Null and empty texts get the intercept-only score. Rows are scored independently, without a
    shuffle, so duplicate rows and null ids do not affect the scores.
    """
    words = list(model.term_weights)
    patterns = list(model.pattern_weights)
    features_df = _with_terms(select_texts(docs), words, patterns, ["doc_id"])
    weights = [*model.term_weights.values(), *model.pattern_weights.values()]
    weight_lookup = constant_array(weights, "double")
    margin = F.aggregate(
        "terms", F.lit(model.intercept), lambda acc, term: acc + weight_lookup[term]
    )
    scored = features_df.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _with_default_label(joined: DataFrame) -> DataFrame:
    """Fill the ``label`` of unmatched rows with ``UNLABELLED`` and drop ``doc_id``."""
    return joined.fillna(UNLABELLED, ["label"]).drop("doc_id")


def _word_counts(texts: DataFrame, toxicity: str) -> DataFrame:
    """Compute the toxicity sum and document frequency of each word and stem."""
    return (
        texts.select("text", F.col(toxicity).alias("toxicity"))
        .mapInArrow(count_terms, COUNT_SCHEMA)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )


def _merge_word_counts(counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Sum two word count tables by term.

    Both have one row per term, so the join is not skewed. With a union and aggregation, the few
    tasks scanning ``stored_counts`` would each buffer all their terms with nothing to combine.
    """
    previous = stored_counts.toDF("term", "earlier_toxic", "earlier_total").hint(
        "shuffle_hash"
    )
    joined = counts.join(previous, "term", "full").fillna(0)
    sums = [
        (joined[name] + joined[f"earlier_{name}"]).alias(name)
        for name in ("toxic", "total")
    ]
    return joined.select("term", *sums)


def _toxic_base_rate(counts: DataFrame) -> float:
    overall = counts.where(F.col("term") == ALL_TEXTS_TERM).first()
    return 0.0 if overall is None else overall.toxic / overall.total


def _select_terms(
    counts: DataFrame, test: Callable[..., np.ndarray], space: Workspace
) -> set[str]:
    """Return the words and stems whose ``counts`` pass ``test``, filtering before collecting."""
    candidates = counts.where((F.col("toxic") > 0) & (F.col("term") != ALL_TEXTS_TERM))
    selected = space.store(
        candidates.mapInArrow(partial(passing_terms, test=test), COUNT_SCHEMA)
    )
    return set(selected.toArrow()["term"].to_pylist())


def _is_lexicon_candidate(
    toxic: np.ndarray, total: np.ndarray, base_rate: float
) -> np.ndarray:
    """Flag terms that qualify for a lexicon in the best case, with one non-toxic text held out."""
    is_stem = np.zeros(len(toxic), bool)
    return mine_lexicons(toxic, np.maximum(total - 1, toxic), base_rate, is_stem) > 0


def _with_terms(
    texts: DataFrame, words: list[str], patterns: list[str], kept: list[str]
) -> DataFrame:
    """Return the ``kept`` columns and ``terms``, the matched indices into ``words + patterns``."""
    vocabulary = texts.sparkSession.sparkContext.broadcast(words)
    indexed_df = texts.mapInArrow(
        partial(number_terms, vocabulary=vocabulary, patterns=patterns, kept=kept),
        f"{texts.select(kept).schema.toNullable().toDDL()}, words array<int>, patterns array<int>",
    )
    return indexed_df.select(*kept, F.concat("words", "patterns").alias("terms"))


def _term_counts(
    rows: DataFrame, toxicity: str, n_terms: int
) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Return per-term toxicity sums and document frequencies, followed by the overall totals."""
    term_stats = (
        rows.select(toxicity, F.explode(F.array_append("terms", n_terms)).alias("term"))
        .groupBy("term")
        .agg(F.sum(toxicity).cast("double").alias("toxic"), F.count("*").alias("total"))
        .toArrow()
    )
    toxic, total = np.zeros((2, n_terms + 1))
    toxic[term_stats["term"].to_numpy()] = term_stats["toxic"].to_numpy()
    total[term_stats["term"].to_numpy()] = term_stats["total"].to_numpy()
    return toxic[:-1], total[:-1], float(toxic[-1]), int(total[-1])


def _vote_bitmask(
    features_df: DataFrame,
    words: list[str],
    patterns: list[str],
    voters: Sequence[Voter],
) -> Column:
    """Build a bitmask of the voters that fire on a text: ``voters`` first, then the mined voters.

    Labelled texts use leave-one-out lexicons; otherwise label leakage would make the mined voters
    look perfectly accurate.
    """
    term_to_index = {term: index for index, term in enumerate([*words, *patterns])}
    seed_masks = np.zeros(len(words) + len(patterns), np.int64)
    for bit, voter in enumerate(voters):
        seed_masks[
            [term_to_index[term] for term in (*voter.words, voter.pattern) if term]
        ] |= (1 << bit)

    labelled_df = features_df.where(F.col("label") != UNLABELLED)
    toxic, total, toxic_sum, n_texts = _term_counts(
        labelled_df, "label", len(seed_masks)
    )
    is_stem = np.array(
        [word.endswith("*") for word in words] + [True] * len(patterns), bool
    )
    base_rate = toxic_sum / max(n_texts, 1)
    leave_one_out = [(toxic, total), (toxic, total - 1), (toxic - 1, total - 1)]
    masks_by_label = [
        seed_masks | mine_lexicons(*counts, base_rate, is_stem) << len(voters)
        for counts in leave_one_out
    ]
    term_masks = constant_array(np.array(masks_by_label).tolist(), "array<int>")[
        F.col("label") - UNLABELLED
    ]
    return F.aggregate(
        "terms", F.lit(0), lambda acc, term: acc.bitwiseOR(term_masks[term])
    )


def _fit_posteriors(
    votes_df: DataFrame, voters: Sequence[Voter]
) -> tuple[DataFrame, LabelModel]:
    """Fit the label model on vote combination counts, and return the posteriors and the model."""
    vote_counts = votes_df.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, labels, counts = (
        vote_counts[name].to_numpy() for name in ("votes", "label", "count")
    )
    says_toxic = np.array([voter.says_toxic for voter in voters])
    vote_matrix = votes[:, None] >> np.arange(len(voters)) & 1
    model = fit_label_model(vote_matrix, counts, labels, says_toxic)
    rows = list(zip(votes.tolist(), labels.tolist(), model.posterior.tolist()))
    posteriors = create_local_df(
        votes_df.sparkSession, rows, "votes int, label int, posterior double"
    )
    return posteriors, model


def _fit_classifier(
    train_df: DataFrame, n_terms: int, setup: WeakSupervision, space: Workspace
) -> tuple[float, list[float]]:
    """Fit a logistic regression on soft labels, and return the intercept and term weights.

    Each text contributes to both classes, weighted by its posterior.
    """
    toxic, total, toxic_sum, n_texts = _term_counts(train_df, "posterior", n_terms)
    feature_mask = setup.is_telling(toxic, total, toxic_sum / max(n_texts, 1))
    if setup.max_terms is not None and feature_mask.sum() > setup.max_terms:
        raise ValueError(
            f"{feature_mask.sum()} terms are telling, but max_terms is {setup.max_terms}"
        )
    weights = np.zeros(n_terms)
    if not feature_mask.any():
        return math.log((toxic_sum + 0.1) / (n_texts - toxic_sum + 1)), weights.tolist()

    is_selected = constant_array(feature_mask.tolist(), "boolean")
    posterior = F.col("posterior")
    examples = space.store(
        train_df.groupBy(
            F.filter("terms", lambda term: is_selected[term]).alias("terms")
        )
        .agg(F.array(F.sum(1 - posterior), F.sum(posterior)).alias("weights"))
        .select(
            F.col("terms").cast("array<string>"),
            F.posexplode("weights").alias("label", "weight"),
        )
    )
    vocabulary = [str(index) for index in np.flatnonzero(feature_mask)]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features"
    ).transform(examples)
    model = LogisticRegression(
        weightCol="weight",
        regParam=setup.penalty / n_texts,
        standardization=False,
        maxIter=50,
    ).fit(vectors)
    weights[feature_mask] = model.coefficients.toArray()
    return model.intercept, weights.tolist()
