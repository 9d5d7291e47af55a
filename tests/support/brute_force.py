"""Slow, simple reference implementations of the models, independent of the library's code."""

import hashlib
import math

import numpy as np
import pandas as pd

from tassel.queries.catalog import sql_definition
from tassel.schema import FEATURES
from tests.support.compare import run_sql


def hash_key(key: int) -> int:
    return int(hashlib.md5(f"1234:{key}".encode()).hexdigest()[:8], 16)


def with_labels_and_splits(students: pd.DataFrame) -> pd.DataFrame:
    hashes = np.array([hash_key(key) for key in students.student_id])
    label = (students.target == "Graduate").astype(float)
    return students.assign(label=label, is_test=hashes % 10000 >= 8000, fold=hashes % 5)


def register(data_dir: str) -> pd.DataFrame:
    return with_labels_and_splits(run_sql(data_dir, "SELECT * FROM students").df())


def load_labelled_records(data_dir: str) -> pd.DataFrame:
    return with_labels_and_splits(
        run_sql(data_dir, sql_definition("student_files_load")).df()
    )


def to_matrix(rows: pd.DataFrame, columns=FEATURES) -> np.ndarray:
    return rows[list(columns)].to_numpy(dtype=float, na_value=np.nan)


def filter_finite_rows(rows: pd.DataFrame, columns=FEATURES) -> pd.DataFrame:
    return rows[np.isfinite(to_matrix(rows, columns)).all(axis=1)]


def predict_probabilities(x: np.ndarray, terms) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(terms[0] + x @ np.array(terms[1:]))))


def log_losses(x: np.ndarray, y, terms) -> np.ndarray:
    margins = terms[0] + x @ np.array(terms[1:])
    return np.logaddexp(0, margins) - np.asarray(y) * margins


def objective(x: np.ndarray, y, terms, penalty: float, l1_share: float = 0.0) -> float:
    scaled = np.array(terms[1:]) * x.std(axis=0, ddof=1)
    reg_term = (
        l1_share * np.abs(scaled).sum() + (1 - l1_share) * np.square(scaled).sum() / 2
    )
    return log_losses(x, y, terms).mean() + penalty * reg_term


def _standardise(x: np.ndarray):
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
    return np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / std]), std


def logistic(x: np.ndarray, y, penalty: float, l1_share: float = 0.0) -> list[float]:
    """Return the optimal intercept and unscaled coefficients, using proximal gradient descent."""
    z, std = _standardise(x)
    y = np.asarray(y)
    weights = np.zeros(z.shape[1])
    step_size = 4 * len(z) / np.linalg.norm(z, 2) ** 2
    while True:
        updated = weights - step_size * z.T @ (
            1 / (1 + np.exp(-z @ weights)) - y
        ) / len(z)
        thresholded = np.sign(updated[1:]) * np.maximum(
            np.abs(updated[1:]) - step_size * penalty * l1_share, 0
        )
        updated[1:] = thresholded / (1 + step_size * penalty * (1 - l1_share))
        if np.abs(updated - weights).max() < 1e-9:
            coefficients = updated[1:] / std
            return [updated[0] - coefficients @ x.mean(axis=0), *coefficients]
        weights = updated


def softmax(x: np.ndarray, y, penalty: float, x_test: np.ndarray) -> np.ndarray:
    """Fit softmax regression to convergence and return class probabilities for ``x_test``."""

    def to_probabilities(margins):
        return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)

    z, std = _standardise(x)
    y_one_hot = np.eye(3)[np.asarray(y, dtype=int)]
    weights = np.zeros((z.shape[1], 3))
    while True:
        gradient = z.T @ (to_probabilities(z @ weights) - y_one_hot) / len(z)
        gradient[1:] += penalty * weights[1:]
        if np.abs(gradient).max() < 1e-9:
            return to_probabilities(
                weights[0] + (x_test - x.mean(axis=0)) / std @ weights[1:]
            )
        weights -= gradient


def tree(
    x: np.ndarray,
    y: np.ndarray,
    x_test: np.ndarray,
    depth: int = 5,
    rng=None,
    merge: bool = False,
) -> np.ndarray:
    """Return class probabilities for ``x_test`` from a greedy Gini tree that tries every threshold.

    ``y`` is one-hot encoded. With ``rng``, each node chooses between two random features.
    With ``merge``, a subtree whose leaves all predict one class is pruned to a leaf, as in MLlib.
    """

    def fit_predict(x, y, x_test, depth):
        leaf_result = np.tile(y.mean(axis=0), (len(x_test), 1)), {
            y.mean(axis=0).argmax()
        }
        candidates = (
            rng.choice(x.shape[1], 2, replace=False) if rng else range(x.shape[1])
        )
        feature, threshold = _best_split(
            x, y, candidates if depth and len(y) > 1 else []
        )
        if feature is None:
            return leaf_result
        probs, classes = leaf_result[0].copy(), set()
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            test_mask = compare(x_test[:, feature], threshold)
            probs[test_mask], child_classes = fit_predict(
                x[train_mask], y[train_mask], x_test[test_mask], depth - 1
            )
            classes |= child_classes
        return leaf_result if merge and len(classes) == 1 else (probs, classes)

    return fit_predict(x, y, x_test, depth)[0]


def _best_split(x: np.ndarray, y: np.ndarray, features) -> tuple:
    best = np.square(y.sum(axis=0)).sum() / len(y) + 1e-9, None, None
    for feature in features:
        order = np.argsort(x[:, feature])
        values, left = x[order, feature], np.cumsum(y[order], axis=0)[:-1]
        right = y.sum(axis=0) - left
        purity = sum(
            np.square(counts).sum(axis=1) / counts.sum(axis=1)
            for counts in (left, right)
        )
        purity[values[:-1] == values[1:]] = 0
        if purity.max() > best[0]:
            best = purity.max(), feature, values[purity.argmax()]
    return best[1:]


def one_hot(labels, num_classes: int = 2) -> np.ndarray:
    return np.eye(num_classes)[np.asarray(labels, dtype=int)]


def tree_accuracy(rows: pd.DataFrame) -> float:
    """Return the training accuracy of a greedy tree with a maximum depth of 5."""
    probs = tree(to_matrix(rows), one_hot(rows.label), to_matrix(rows))
    return (probs.argmax(axis=1) == rows.label).mean()


def forest(
    train: pd.DataFrame, test: pd.DataFrame, depth: int = 5, num_trees: int = 20
) -> np.ndarray:
    rng = np.random.default_rng(5)
    x = to_matrix(train)
    y = one_hot(train.label)
    bootstrap_samples = [rng.integers(len(x), size=len(x)) for _ in range(num_trees)]
    tree_probs = [
        tree(x[rows], y[rows], to_matrix(test), depth, rng)[:, 1]
        for rows in bootstrap_samples
    ]
    return np.mean(tree_probs, axis=0)


def quintile_buckets(x_train: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    ranks = [math.ceil(len(x_train) * quintile / 5) - 1 for quintile in range(1, 5)]
    edges = [np.unique(np.sort(column)[ranks]) for column in x_train.T]
    return np.column_stack(
        [np.searchsorted(e, c, side="right") for e, c in zip(edges, x_test.T)]
    )


def bayes(train_buckets: np.ndarray, y, test_buckets: np.ndarray) -> np.ndarray:
    likelihoods = []
    for label in (0, 1):
        class_rows = train_buckets[np.asarray(y) == label]
        weights = (class_rows.sum(axis=0) + 1) / (
            class_rows.sum() + train_buckets.shape[1]
        )
        likelihoods.append(
            (len(class_rows) + 1) * np.prod(weights**test_buckets, axis=1)
        )
    return likelihoods[1] / sum(likelihoods)
