"""Batch training of logistic regression models: per penalty, fold, year or school.

MLlib scans the data dozens of times for each model. With few features, Newton's method needs
about six scans, and each scan here is shared by all models that have not yet converged. Tasks
compute partial sums of the loss and its derivatives, Spark aggregates them, and only the weight
update, which solves a small linear system, runs on the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tassel.functions.columns import ColumnOrName, as_column, as_columns, double_array
from tassel.functions.numbers import overflow_safe
from tassel.kernels import logistic as tasks
from tassel.kernels.blocks import as_matrix, scale_factors
from tassel.kernels.logistic import LossRequest, fit_in_memory
from tassel.kernels.newton import NewtonSolver, Scaling
from tassel.operators.partitioning import MAX_GROUP_ROWS, GroupSplit, split_large_groups
from tassel.runtime import cached, checkpoint_eagerly, create_local_df
from tassel.schema import to_ddl

# Segment statistics are collected to the driver, so fit large groups in batches of about this size.
LARGE_GROUPS_AT_ONCE = 10_000


@dataclass(frozen=True)
class FitConfig:
    """Training segments and elastic-net penalty for one model."""

    segments: tuple[int, ...]
    penalty: float
    l1_share: float = 0.0


@dataclass(frozen=True)
class FitResult:
    """A converged model with its training row counts and final objective value."""

    rows: int
    positives: int
    objective: float
    scaling: Scaling
    weights: np.ndarray

    @property
    def terms(self) -> list[float]:
        """The intercept followed by the coefficients, on the original feature scale."""
        return self.scaling.raw_terms(self.weights)


@dataclass(frozen=True)
class HoldoutStats:
    """Evaluation totals for one model on one segment."""

    rows: int
    positives: int
    expected_positives: float
    total_loss: float

    @property
    def mean_loss(self) -> float:
        """The mean log loss per row."""
        return self.total_loss / self.rows


def term_types(features: Sequence[str]) -> dict[str, str]:
    """Return the column names and types used to store ``FitResult.terms``."""
    return {"intercept": "double", **{f"{name}_coef": "double" for name in features}}


class SegmentedExamples:
    """Cached examples in numbered segments, for fitting models on any subset of segments."""

    def __init__(self, blocks: DataFrame, segments: Mapping[int, Row]):
        self._blocks = blocks
        self.segments = segments

    def fit(self, configs: Sequence[FitConfig]) -> list[FitResult]:
        """Fit one model per config to convergence, sharing scans between models."""
        get_pooled_stats = cache(self._pooled)
        pooled_stats = [get_pooled_stats(config.segments) for config in configs]
        solvers = [
            NewtonSolver(
                row_count,
                positives,
                len(scaling.means),
                config.penalty,
                config.l1_share,
            )
            for config, (row_count, positives, scaling) in zip(configs, pooled_stats)
        ]
        while requests := {
            idx: LossRequest(configs[idx].segments, pooled_stats[idx][-1], solver.trial)
            for idx, solver in enumerate(solvers)
            if not solver.done
        }:
            for idx, sums in self._scan(requests).items():
                solvers[idx].advance(sums)
        return [
            FitResult(row_count, positives, solver.objective, scaling, solver.best)
            for solver, (row_count, positives, scaling) in zip(solvers, pooled_stats)
        ]

    def test(
        self, fits: Sequence[FitResult], segments: Sequence[int]
    ) -> list[HoldoutStats]:
        """Evaluate each model on its corresponding segment, all in a single scan."""
        requests = [
            LossRequest([holdout], fit.scaling, fit.weights)
            for fit, holdout in zip(fits, segments)
        ]
        sums = self._scan(dict(enumerate(requests)))
        results = []
        for idx, segment in enumerate(segments):
            row_count = self.segments[segment].rows
            positives = self.segments[segment].positives
            # The intercept gradient is the sum of the probabilities minus the sum of the labels.
            total_loss, gradient = sums[idx][:2].tolist()
            results.append(
                HoldoutStats(row_count, positives, positives + gradient, total_loss)
            )
        return results

    def _scan(self, requests: Mapping[int, LossRequest]) -> dict[int, np.ndarray]:
        partials = self._blocks.mapInArrow(
            partial(tasks.probe_blocks, requests), tasks.SUMS_SCHEMA
        )
        sums = {idx: [] for idx in requests}
        for idx, _, total in sorted(
            partials.groupBy("probe", "slot").sum("amount").collect()
        ):
            sums[idx].append(total)
        return {idx: np.array(totals) for idx, totals in sums.items()}

    def _pooled(self, segments: tuple[int, ...]) -> tuple[int, int, Scaling]:
        """Return the pooled row count, positive count and feature scaling of the segments."""
        segment_stats = [
            self.segments[segment] for segment in segments if segment in self.segments
        ]
        if not segment_stats:
            raise ValueError("There are no usable rows to train on")
        sizes, positives, means, stddevs, mins, maxs = (
            np.array([stats[name] for stats in segment_stats])
            for name in ("rows", "positives", "means", "deviations", "lows", "highs")
        )
        row_count = int(sizes.sum())
        scales = scale_factors(np.maximum(np.abs(mins), np.abs(maxs)).max(axis=0))
        means = means / scales
        variances = np.square(stddevs / scales)
        mean = sizes @ means / row_count
        stddev = np.sqrt(
            sizes @ (variances + np.square(means - mean)) / max(row_count - 1, 1)
        )
        non_constant = mins.min(axis=0) < maxs.max(axis=0)
        return (
            row_count,
            int(positives.sum()),
            Scaling.of(scales, mean, stddev, non_constant),
        )


@contextmanager
def segmented_examples(
    examples: DataFrame, features: Sequence[str], segment: ColumnOrName
) -> Iterator[SegmentedExamples]:
    """Cache rows with finite features and a 0/1 ``label`` by a non-null integer ``segment``.

    One row per segment is collected to the driver, so ``segment`` must have low cardinality:
    folds, smallint years or one batch of groups. For a high-cardinality key, use
    ``fit_per_group``, which handles the batching.
    """
    df = examples.select(
        as_column(segment).alias("segment"), *as_columns(features), "label"
    )
    agg_funcs = {
        "means": partial(overflow_safe, F.avg),
        "deviations": partial(overflow_safe, F.stddev_pop),
        "lows": F.min,
        "highs": F.max,
    }
    stats_df = df.groupBy("segment").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        *[
            F.array(*map(agg, as_columns(features))).alias(name)
            for name, agg in agg_funcs.items()
        ],
    )
    segment_stats = stats_df.collect()
    values_df = df.select("segment", double_array([*features, "label"]).alias("values"))
    with cached(values_df.mapInArrow(tasks.pack_blocks, tasks.BLOCK_SCHEMA)) as blocks:
        yield SegmentedExamples(blocks, {row.segment: row for row in segment_stats})


def fit_per_group(
    examples: DataFrame,
    key: str,
    row_key: str,
    features: Sequence[str],
    penalty: float,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Fit a ridge logistic regression for each non-null integer ``key`` that has both labels.

    A group of up to ``max_group_rows`` rows is fitted in a single task. Larger groups are
    range-partitioned by their unique ``row_key`` and fitted together with the same algorithm.
    """
    types = {
        key: "bigint",
        "rows": "bigint",
        "positives": "bigint",
        "objective": "double",
    }
    types |= term_types(features)
    arrow_schema = pa.schema(
        (name, pa.int64() if dtype == "bigint" else pa.float64())
        for name, dtype in types.items()
    )

    def fit_group(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        fit = fit_in_memory(as_matrix(table), penalty)
        records = [dict(zip(types, (group_key[0].as_py(), *fit)))] if fit else []
        return pa.Table.from_pylist(records, arrow_schema)

    groups = split_large_groups(examples.dropna(subset=key), [key], max_group_rows)
    small_df = groups.small.select(
        key, double_array([*features, "label"]).alias("values")
    )
    fits = small_df.groupBy(key).applyInArrow(fit_group, to_ddl(types))
    for batch in _fit_large_groups(groups, key, row_key, features, penalty):
        fits = fits.union(
            checkpoint_eagerly(
                create_local_df(examples.sparkSession, batch, to_ddl(types))
            )
        )
    return fits


def _fit_large_groups(
    groups: GroupSplit, key: str, row_key: str, features: Sequence[str], penalty: float
) -> Iterator[list[tuple]]:
    """Yield fit results for the large groups in batches, bounding the number of active solvers."""
    num_batches = math.ceil(groups.large_groups / LARGE_GROUPS_AT_ONCE)
    for batch_id in range(num_batches):
        batch_df = groups.large.where(F.pmod(F.xxhash64(key), num_batches) == batch_id)
        # Range partitioning gives each task many rows from few groups, which keeps blocks full.
        batch_df = batch_df.repartitionByRange(
            groups.slices // num_batches + 1, key, row_key
        )
        with segmented_examples(batch_df, features, key) as examples:
            trainable = [
                group
                for group, stats in examples.segments.items()
                if 0 < stats.positives < stats.rows
            ]
            fits = examples.fit([FitConfig((group,), penalty) for group in trainable])
        yield [
            (group, fit.rows, fit.positives, fit.objective, *fit.terms)
            for group, fit in zip(trainable, fits)
        ]
