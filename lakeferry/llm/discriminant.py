"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Based on Friedman, "Regularized Discriminant Analysis" (1989). High-quality text forms a tight cluster in feature
space, surrounded by low-quality text. Per-class covariances can capture this, whereas a linear model cannot.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from lakeferry.llm.batches import map_vectors
from lakeferry.llm.documents import unique_column_name
from lakeferry.llm.text_statistics import FEATURES, examples, features, text_counts
from lakeferry.workspace import materialize_as_parquet

THRESHOLD = 0.5
POOLING = 0.02
SHRINKAGE = 0.05
NOISY_WORD_COUNT = 100
_MIN_VARIANCE = 1e-4
_LENGTH_FEATURE_INDEX = list(FEATURES).index("length")
# Lower bound of each word-count bin. Texts with no words fall into the first bin.
_WORD_COUNT_BINS = 2 ** np.arange(13)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with its covariance-dependent terms precomputed."""

    mean: np.ndarray
    # The inverse of the covariance's Cholesky factor, which turns Mahalanobis distances into Euclidean ones.
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.whitener, points - self.mean)
        return self.log_scale - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityDiscriminant:
    """Classifier that scores a text by the posterior probability that it is high quality, given its statistics."""

    # One (negative, positive) pair of class distributions per word-count bin.
    bands: tuple[tuple[Gaussian, Gaussian], ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
        noisy_words: int = NOISY_WORD_COUNT,
    ) -> "QualityDiscriminant":
        """Fit on all `text_statistics.examples`. Spark aggregates the moments, so only two rows are collected.

        Each class covariance is blended with the overall covariance by `pooling`, then shrunk towards the overall
        diagonal by `shrinkage`. Each class also gets one pseudo-observation of the overall covariance per feature,
        which stabilises small classes. If either class has no examples, every text scores 0.5.

        Statistics of short texts are noisy, which would push clean short texts outside the positive cluster. To
        compensate, for texts of n words both covariances are inflated by `noisy_words` / n times the positive one.
        """
        num_features = len(FEATURES)
        moments = _compute_class_moments(examples, num_features)
        if not moments[:, 0, 0].all():
            moments[:] = 0
        total_count, _, overall_cov = _summarize_moments(moments.sum(axis=0))
        diagonal_cov = np.diag(np.maximum(np.diag(overall_cov), _MIN_VARIANCE))
        _, _, positive_cov = _summarize_moments(moments[1])

        def fit_gaussian(label: int, word_count: int) -> Gaussian:
            class_count, mean, cov = _summarize_moments(moments[label])
            pool_weight = pooling + (1 - pooling) * num_features / (
                class_count + num_features
            )
            cov = (1 - shrinkage) * (
                (1 - pool_weight) * cov + pool_weight * overall_cov
            ) + shrinkage * diagonal_cov
            return Gaussian.of(
                mean,
                cov + positive_cov * noisy_words / word_count,
                (class_count + 1) / (total_count + 2),
            )

        return cls(
            tuple(
                (fit_gaussian(0, word_count), fit_gaussian(1, word_count))
                for word_count in _WORD_COUNT_BINS
            )
        )

    def probability(self, points: np.ndarray) -> np.ndarray:
        """Return the probability of the positive (high-quality) class for each feature vector."""
        bin_indices = np.searchsorted(
            _WORD_COUNT_BINS[1:],
            np.expm1(points[:, _LENGTH_FEATURE_INDEX]).round(),
            "right",
        )
        log_odds = np.empty(len(points))
        for bin_index, (negative, positive) in enumerate(self.bands):
            in_bin = bin_indices == bin_index
            log_odds[in_bin] = positive.log_density(
                points[in_bin]
            ) - negative.log_density(points[in_bin])
        return (1 + np.tanh(log_odds / 2)) / 2

    def score(self, counts: Column) -> Column:
        """Return a score in [0, 1] for a `text_counts` column, including for null or empty texts."""
        return map_vectors(self.probability, features(counts))

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`. Each text is scored independently, with no shuffle."""
        counts_col = unique_column_name(docs, "counts")
        return (
            docs.withColumn(counts_col, text_counts("text"))
            .filter(self.score(col(counts_col)) >= threshold)
            .drop(counts_col)
        )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on the rows of `docs` labelled in `labels`, and return all rows that score at least `threshold`.

    Counts are materialized alongside the texts, so they are computed once and the texts are never shuffled. Null,
    empty and duplicate texts are scored like any other. If either class has no labels, every text scores 0.5.
    """
    counts_col = unique_column_name(docs, "counts")
    docs_with_counts = materialize_as_parquet(
        docs.withColumn(counts_col, text_counts("text")), "counts"
    )
    model = QualityDiscriminant.fit(
        examples(
            docs_with_counts.select("doc_id", col(counts_col).alias("counts")), labels
        )
    )
    return docs_with_counts.filter(model.score(col(counts_col)) >= threshold).drop(
        counts_col
    )


def _compute_class_moments(examples: DataFrame, num_features: int) -> np.ndarray:
    """Sum the outer products of (1, features) per label, giving the count, feature sums and cross-product sums."""
    terms = ["1D", *(f"features[{index}]" for index in range(num_features))]
    rows, columns = np.triu_indices(num_features + 1)
    sum_exprs = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, num_features + 1, num_features + 1))
    for label, values in (
        examples.groupBy("label")
        .agg(expr(f"array({sum_exprs})").alias("sums"))
        .collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments


def _summarize_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance from a moment matrix."""
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return moments[0, 0], mean, averages[1:, 1:] - np.outer(mean, mean)
