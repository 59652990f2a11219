"""A kernel ridge classifier for document quality, fitted in closed form in a few passes.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the text
statistics with a linear model. Each task accumulates the normal equations of its labelled rows,
and only those fixed-size sums are collected and solved. Aggregating them per fold also gives
out-of-fold scores without an extra pass, and an isotonic regression fitted to those scores
calibrates ridge scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.llm.text_statistics import STATISTIC_NAMES, text_statistics
from leadrank.sources.scratch import as_scratch_table

# Clip statistics to this many standard deviations. This keeps the worst texts close to the
# negative examples; a Gaussian kernel gives no signal far from the training data.
MAX_DEVIATIONS = 5.0

# Every task emits a full matrix, so give each task many rows and cap the number of tasks.
EXAMPLES_PER_TASK = 5_000
MAX_TASKS_PER_FOLD = 400
ROWS_PER_MATMUL = 2_000

# Ridge scores are clipped and rounded to bound the size of the calibration histogram.
SCORE_RANGE, SCORE_DIGITS = (-1.0, 2.0), 3


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters of the classifier. Training uses all labelled rows.

    Attributes:
        n_features: Number of random Fourier features.
        bandwidth: Width of the Gaussian kernel, in standard deviations of the statistics.
        ridge: L2 penalty on the weights; not applied to the intercept.
        folds: Number of folds for the out-of-fold scores. Identical texts share a fold.
        seed: Seed for the random features.
    """

    n_features: int = 384
    bandwidth: float = 5.0
    ridge: float = 0.05
    folds: int = 5
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate the kernel, followed by an intercept column."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, settings: KernelSettings
    ) -> FourierMap:
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.normal(
            0, 1 / settings.bandwidth, (len(mean), settings.n_features)
        )
        phases = rng.uniform(0, 2 * np.pi, settings.n_features)
        return cls(mean, np.where(stddev > 1e-9, stddev, 1.0), frequencies, phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = ((statistics - self.mean) / self.deviation).clip(
            -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        features = np.cos(scaled @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])

    def in_steps(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(row slice, features)`` for a batch, in chunks of bounded size."""
        matrix = statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
        for start in range(0, len(matrix), ROWS_PER_MATMUL):
            rows = slice(start, start + ROWS_PER_MATMUL)
            yield rows, self(matrix[rows])


@dataclass(frozen=True)
class QualityClassifier:
    """A ridge model over Fourier features, with isotonic calibration of its scores."""

    features: FourierMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: KernelSettings = KernelSettings()
    ) -> QualityClassifier:
        """Fit to rows of ``statistics`` and ``label``. Labels other than 0 and 1 are ignored.

        Duplicate rows are weighted by their count. If only one class is present, every text gets
        that class as its score. With no examples, every text gets 0.5.
        """
        fold = F.pmod(F.xxhash64("statistics"), F.lit(settings.folds)).alias("fold")
        labelled = examples.filter(F.col("label").isin(0, 1))
        training_data = as_scratch_table(
            labelled.select("statistics", F.col("label").cast("double"), fold),
            "examples",
        )
        columns = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
        n_examples, base_rate, mean, stddev = training_data.agg(
            F.count("*"),
            F.coalesce(F.avg("label"), F.lit(0.5)),
            F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)),
            F.array(
                *(F.coalesce(F.stddev_pop(column), F.lit(0.0)) for column in columns)
            ),
        ).first()
        features = FourierMap.draw(np.array(mean), np.array(stddev), settings)
        if not n_examples or base_rate in (0, 1):
            return cls(
                features,
                np.zeros(settings.n_features + 1),
                np.zeros(1),
                np.r_[base_rate],
            )

        fold_equations = _build_normal_equations(
            training_data, n_examples, features, settings
        )
        total = fold_equations.sum(axis=0)
        oof_weights = np.array(
            [
                _solve_ridge(total - held_out, settings.ridge)
                for held_out in fold_equations
            ]
        )
        return cls(
            features,
            _solve_ridge(total, settings.ridge),
            *_calibrate(training_data, features, oof_weights),
        )

    def probability(self, statistics: Column | str) -> Column:
        """Return the calibrated probability of label 1, given a text's statistics."""
        features, weights = self.features, self.weights
        breakpoints = self.ridge_scores, self.probabilities

        def predict(batch: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [chunk @ weights for _, chunk in features.in_steps(batch)]
            )
            return pa.array(np.interp(scores, *breakpoints).clip(0.0, 1.0).round(9))

        return F.arrow_udf(predict, "double")(statistics)


def score_quality(
    documents: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and score every document from its text alone.

    Returns ``doc_id``, the probability ``score`` and ``predicted``, which is 1 if ``score >= 0.5``;
    other input columns are ignored. Each text is read once and never shuffled. Null text is scored
    as empty text, duplicate rows are preserved, and empty input gives empty output.
    """
    doc_stats = as_scratch_table(
        documents.select("doc_id", text_statistics("text").alias("statistics")),
        "statistics",
    )
    examples = doc_stats.join(labels.select("doc_id", "label"), "doc_id")
    score = QualityClassifier.fit(examples, settings).probability("statistics")
    scored = doc_stats.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _build_normal_equations(
    examples: DataFrame, n_examples: int, features: FourierMap, settings: KernelSettings
) -> np.ndarray:
    """Build the matrix ``[Z'Z | Z'y]`` for each fold from its features ``Z`` and labels ``y``."""
    size = settings.n_features + 1
    tasks_per_fold = min(
        math.ceil(n_examples / settings.folds / EXAMPLES_PER_TASK), MAX_TASKS_PER_FOLD
    )
    salt = F.pmod(F.hash("statistics"), F.lit(tasks_per_fold))
    example_counts = examples.groupBy("statistics", "label", "fold").count()
    partitioned = example_counts.repartitionById(
        settings.folds * tasks_per_fold,
        (F.col("fold") * tasks_per_fold + salt).cast("int"),
    )

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, fold = np.zeros((size, size + 1)), None
        for batch in batches:
            labels = batch["label"].to_numpy()
            counts = batch["count"].to_numpy()
            fold = batch["fold"][0].as_py()
            for rows, chunk in features.in_steps(batch["statistics"]):
                sums += (chunk.T * counts[rows]) @ np.column_stack(
                    [chunk, labels[rows]]
                )
        if fold is not None:
            yield pa.record_batch(
                {"row": np.arange(size) + fold * size, "sums": list(sums)}
            )

    summed = (
        partitioned.mapInArrow(accumulate_partition, "row long, sums array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
                "sums"
            )
        )
        .toArrow()
    )
    equations = np.zeros((settings.folds * size, size + 1))
    equations[summed["row"].to_numpy()] = np.stack(summed["sums"].to_numpy())
    return equations.reshape(settings.folds, size, size + 1)


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    # A tiny penalty on the intercept keeps the system solvable when there are no training rows.
    penalties = np.r_[np.full(len(equations) - 1, l2_penalty), 1e-9]
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _calibrate(
    examples: DataFrame, features: FourierMap, weights_by_fold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on out-of-fold scores and return its breakpoints."""

    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = [
            np.einsum("ij,ij->i", chunk, weights_by_fold[folds.to_numpy()[rows]])
            for rows, chunk in features.in_steps(statistics)
        ]
        return pa.array(np.concatenate(scores).clip(*SCORE_RANGE).round(SCORE_DIGITS))

    score = F.arrow_udf(score_out_of_fold, "double")("statistics", "fold")
    histogram = (
        examples.select(score.alias("score"), "label")
        .groupBy("score")
        .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    isotonic = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
        histogram
    )
    return isotonic.boundaries.toArray(), isotonic.predictions.toArray()
