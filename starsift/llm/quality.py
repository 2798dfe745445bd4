"""Document quality classifier using calibrated kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed number
of features. The normal equations are accumulated per partition, so training uses all labelled rows
while collecting only fixed-size matrices to the driver. Sums are kept per fold to give every row an
out-of-fold score. Isotonic regression then calibrates those scores into probabilities.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from starsift.llm.tasks import batch_udf, map_partitions, workspace
from starsift.llm.text_statistics import STATISTICS

_FOLDS = 5
_ROWS_PER_BATCH = 2048
# Z-scores are clipped to this many standard deviations.
_MAX_DEVIATIONS = 6
# Ridge scores cluster around 0 and 1. Calibration uses bins of this width over [-1, 2].
_BIN_WIDTH = 0.002


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map approximating a Gaussian kernel, plus an intercept column."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        z_scores = np.clip(
            (values - self.mean) / self.deviation, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(values))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, to the output of ``with_statistics``."""

        def predict_proba(statistics: pa.Array) -> pa.Array:
            raw_scores = _ridge_scores(
                self.features, self.weights[:, None], statistics
            )[:, 0]
            return pa.array(np.interp(raw_scores, self.knots, self.probabilities))

        score_udf = batch_udf(stats_df.sparkSession, predict_proba, "double")
        return stats_df.withColumn("score", score_udf("statistics"))


def fit(
    stats_df: DataFrame,
    label_col: str,
    n_frequencies: int = 128,
    bandwidth: float = math.sqrt(len(STATISTICS)),
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the output of ``with_statistics``, using rows where ``label_col`` is 0 or 1.

    Other labels, including null, are ignored, and duplicate rows are all counted. If only one class
    is present, every score equals its label; with no labelled rows, every score is 0.5.
    ``bandwidth`` is the kernel width in standard deviations.
    """
    # Assign folds by content hash so duplicates can't leak between training and validation.
    fold = pmod(xxhash64("statistics"), lit(_FOLDS)).alias("fold")
    examples = stats_df.select(
        "statistics", col(label_col).cast("double").alias("label"), fold
    )
    with workspace() as store:
        examples = store(examples.filter(col("label").isin(0, 1)))
        frequencies = np.random.default_rng(seed).normal(
            size=(len(STATISTICS), n_frequencies)
        )
        features = FourierFeatures(*_moments(examples), frequencies / bandwidth)

        def solve_ridge(gram: np.ndarray) -> np.ndarray:
            return np.linalg.solve(
                gram[:-1, :-1] + ridge * np.eye(len(gram) - 1), gram[:-1, -1]
            )

        fold_grams = _normal_equations(examples, features)
        total_gram = fold_grams.sum(axis=0)
        cv_weights = np.column_stack(
            [solve_ridge(total_gram - gram) for gram in fold_grams]
        )
        calibration_curve = fit_isotonic(_score_bins(examples, features, cv_weights))
    return QualityModel(features, solve_ridge(total_gram), *calibration_curve)


def fit_isotonic(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to sorted ``(score, n_positive, n_rows)`` bins.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    pools = []
    for score, n_positive, n_rows in bins:
        min_score = score
        while pools and pools[-1][2] * n_rows >= n_positive * pools[-1][3]:
            min_score, _, prev_n_positive, prev_n_rows = pools.pop()
            n_positive = n_positive + prev_n_positive
            n_rows = n_rows + prev_n_rows
        pools.append((min_score, score, n_positive, n_rows))
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    pool_array = np.array(pools)
    return pool_array[:, :2].ravel(), np.repeat(pool_array[:, 2] / pool_array[:, 3], 2)


def _moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.agg(
        *(array(*map(agg_fn, stat_cols)) for agg_fn in (avg, stddev_pop))
    )
    mean, stddev = np.nan_to_num(np.array(moments.first(), float))
    return mean, np.where(stddev > 1e-9, stddev, 1)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label as the last column."""
    size = 2 * features.frequencies.shape[1] + 2
    triu_i, triu_j = np.triu_indices(size)

    def accumulate_partition(batches):
        grams = np.zeros((_FOLDS, size, size))
        for batch in batches:
            for fold in range(_FOLDS):
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                matrix = np.column_stack(
                    [features(rows["statistics"]), rows["label"].to_numpy()]
                )
                grams[fold] += matrix.T @ matrix
        values = grams[:, *np.triu_indices(size)].ravel()
        yield {"cell": np.flatnonzero(values), "value": values[values != 0]}

    partial_sums = map_partitions(
        examples, accumulate_partition, "cell int, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    fold, idx = np.divmod(cells["cell"].to_numpy(), len(triu_i))
    grams = np.zeros((_FOLDS, size, size))
    grams[fold, triu_i[idx], triu_j[idx]] = grams[fold, triu_j[idx], triu_i[idx]] = (
        cells["value"]
    )
    return grams


def _score_bins(
    examples: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> list:
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = _ridge_scores(features, cv_weights, statistics)
        return pa.array(np.clip(scores[np.arange(len(folds)), folds.to_numpy()], -1, 2))

    score = batch_udf(examples.sparkSession, score_out_of_fold, "double")(
        "statistics", "fold"
    )
    binned = examples.select(
        (F.round(score / _BIN_WIDTH) * _BIN_WIDTH).alias("bin"), "label"
    )
    return sorted(binned.groupBy("bin").agg(F.sum("label"), count("*")).collect())


def _ridge_scores(features: FourierFeatures, weights: np.ndarray, statistics: pa.Array):
    starts = range(0, len(statistics) + 1, _ROWS_PER_BATCH)
    return np.vstack(
        [features(statistics[i : i + _ROWS_PER_BATCH]) @ weights for i in starts]
    )
