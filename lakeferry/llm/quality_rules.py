"""Quality filtering with two fixed rules and gradient-boosted trees trained on labelled documents."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from lakeferry.llm.batches import map_vectors
from lakeferry.llm.boosting import BoostingParams, Forest, fit_forest
from lakeferry.llm.documents import unique_column_name
from lakeferry.llm.text_statistics import FEATURES, features, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
THRESHOLD = 0.5
MAX_EXAMPLES = 100_000
# Regardless of the labels, the score is non-decreasing in features marked 1 and non-increasing in those marked -1.
MONOTONE_CONSTRAINTS = {
    "length": 1,
    "top_word": -1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "symbols": -1,
    "exclamations": -1,
}


def fails_fixed_rules(counts: Column) -> Column:
    """Check whether `text_counts` show too few words or too many repeated words. Null and empty texts fail."""
    word_count = counts["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that keeps texts that pass the fixed rules and have a model score of at least `threshold`."""

    forest: Forest
    threshold: float = THRESHOLD

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> "QualityRules":
        """Train on at most `max_examples` rows of `text_statistics.examples`, sampled by a hash of doc_id.

        Only the sample is collected to the driver. With no examples, only the fixed rules apply.
        """
        if unknown_features := set(monotone_constraints) - set(FEATURES):
            raise ValueError(f"no such features: {sorted(unknown_features)}")
        sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
        candidates = examples.filter(sample_key * examples.count() <= max_examples)
        sample = (
            candidates.orderBy(sample_key, "features").limit(max_examples).toArrow()
        )
        feature_matrix = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        constraints = np.array([monotone_constraints.get(name, 0) for name in FEATURES])
        return cls(
            fit_forest(
                feature_matrix, sample["label"].to_numpy(), constraints, boosting_params
            )
        )

    def verdict(self, counts: Column) -> Column:
        """Evaluate `text_counts` and return a struct of base_failed, kept and the model score from 0 to 1."""
        base_failed = fails_fixed_rules(counts)
        score = map_vectors(self.forest.probability, features(counts))
        is_accepted = ~base_failed & (score >= self.threshold)
        return struct(
            base_failed.alias("base_failed"),
            is_accepted.alias("kept"),
            score.alias("score"),
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter. Each row is evaluated on its text alone, with no shuffle."""
        counts_col = unique_column_name(docs, "counts")
        return (
            docs.withColumn(counts_col, text_counts("text"))
            .filter(self.verdict(col(counts_col))["kept"])
            .drop(counts_col)
        )
