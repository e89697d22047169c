"""Promotion response model that predicts the ratio of actual to planned volume.

Fits a linear regression on discount for each mechanic. If the exact mechanic and discount were seen in
training, the prediction is blended with their observed mean, which gains weight as the sample grows.
Training is a single aggregation over exact sums, so the model is deterministic regardless of partitioning.
"""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from lakeferry.functions.values import zero_if_null
from lakeferry.operators.joins import lookup_join
from lakeferry.plans.planning.family import PRODUCT, filter_active_lines, is_live
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.workspace import materialize

PREDICTIONS_TABLE = "response_predictions"
TEST_ERROR_TABLE = "response_test_error"
# Pseudo-count given to the mechanic's regression estimate when blending it with the examples at one discount.
LINE_WEIGHT = 1

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResponseModel:
    """Fitted model tables: sums per mechanic and discount, and regression coefficients per mechanic."""

    offers: DataFrame
    mechanics: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit `actual_ratio` on `mechanic` and `discount_pct`, treating null as a separate feature value."""
        offers = materialize(
            examples.groupBy("mechanic", "discount_pct").agg(
                F.count("*").alias("examples"),
                F.sum(col("actual_ratio").cast("decimal(22,9)")).alias("ratios"),
            )
        )
        discount = col("discount_pct")
        count = col("examples")
        ratio_sum = col("ratios")

        def mean(group_sum: Column) -> Column:
            """Compute the mean from per-group sums, over the examples with a non-null discount."""
            has_discount = discount.isNotNull()
            return F.sum(when(has_discount, group_sum)).cast("double") / F.sum(
                when(has_discount, count)
            )

        mean_discount = mean(discount * count)
        covariance = mean(discount * ratio_sum) - mean_discount * mean(ratio_sum)
        variance = mean(discount * discount * count) - mean_discount * mean_discount
        slope = zero_if_null(
            when(F.count(discount) > 1, try_divide(covariance, variance))
        )
        mechanics = offers.groupBy("mechanic").agg(
            _mean_ratio().alias("mean"),
            slope.alias("slope"),
            (mean(ratio_sum) - slope * mean_discount).alias("intercept"),
        )
        return cls(offers, mechanics)

    @classmethod
    def load(cls, store: SnapshotStore) -> Self:
        """Load the most recently saved model."""
        return cls(store["response_model/offers"], store["response_model/mechanics"])

    def save(self, store: SnapshotStore) -> None:
        """Save this model as the store's current model."""
        store.commit(
            {
                "response_model/offers": self.offers,
                "response_model/mechanics": self.mechanics,
            }
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_ratio`, falling back to the global mean for unseen mechanics and to 1 for an empty model."""
        scored = df
        for table, features in (
            (self.offers, ["mechanic", "discount_pct"]),
            (self.mechanics, ["mechanic"]),
        ):
            # Wrap the features in a struct to make the join key null-safe.
            lookup = table.withColumn("features", struct(*features)).drop(*features)
            scored = lookup_join(
                scored.withColumn("features", struct(*features)), lookup, ["features"]
            )
        linear_estimate = col("intercept") + col("slope") * col("discount_pct")
        prior = coalesce(
            linear_estimate, "mean", self.offers.agg(_mean_ratio()).scalar(), lit(1.0)
        )
        blended = (zero_if_null("ratios") + prior * LINE_WEIGHT) / (
            zero_if_null("examples") + LINE_WEIGHT
        )
        return scored.select(
            *df.columns, greatest(blended, lit(0.0)).alias("predicted_ratio")
        )


def build_response_examples(
    promos: DataFrame, lines: DataFrame, test_from: date
) -> DataFrame:
    """Return the planned product lines of live promotions with a train, test or score `split` based on start date."""
    ratio = try_divide(
        col("actual_qty").cast("double"), col("plan_qty").cast("double")
    ).alias("actual_ratio")
    planned_lines = (
        filter_active_lines(lines, PRODUCT)
        .filter(col("plan_qty") > 0)
        .select("line_id", "promo_id", ratio)
    )
    terms = promos.filter(is_live()).select(
        "promo_id", "mechanic", "discount_pct", "start_date"
    )
    split = (
        when(isnull("actual_ratio") | isnull("start_date"), "score")
        .when(col("start_date") < test_from, "train")
        .otherwise("test")
    )
    return lookup_join(planned_lines, terms, ["promo_id"], "inner").withColumn(
        "split", split
    )


def train_and_score(store: SnapshotStore, test_from: date) -> DataFrame:
    """Fit on promotions that started before `test_from`, save the model, and score all lines with it.

    The mean absolute error on the test split is logged and saved as the store's `response_test_error` note.
    """
    examples = build_response_examples(store["promos"], store["promo_lines"], test_from)
    ResponseModel.fit(examples.filter(col("split") == "train")).save(store)
    scored = ResponseModel.load(store).predict(examples)
    store.commit(
        {
            PREDICTIONS_TABLE: scored.select(
                "line_id", "promo_id", "split", "actual_ratio", "predicted_ratio"
            )
        }
    )
    mae = avg(F.abs(col("predicted_ratio") - col("actual_ratio"))).alias(
        "mean_absolute_error"
    )
    test_metrics = (
        store[PREDICTIONS_TABLE]
        .filter(col("split") == "test")
        .agg(F.count("*").alias("rows"), mae)
    )
    store.commit(notes={TEST_ERROR_TABLE: test_metrics.first().asDict()})
    _log.info("test error of the response model: %s", store.note(TEST_ERROR_TABLE))
    return store[PREDICTIONS_TABLE]


def _mean_ratio() -> Column:
    return F.sum("ratios").cast("double") / F.sum("examples")
