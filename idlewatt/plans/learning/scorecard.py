"""Logistic regression on binned features.

Because every feature is binned, the training data can be aggregated in one pass to a weighted row
per combination of bins. The optimizer then iterates over a table whose size is bounded regardless
of the input size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    exp,
    floor,
    greatest,
    least,
    lit,
    when,
)

from idlewatt.session import materialize

# L2 penalty strength, roughly as an equivalent number of samples. Limits overfitting on rare bins.
PRIOR_EXAMPLES = 30
DECIMALS = 4

# Safety limit only. Training normally converges within a few dozen iterations.
MAX_ITERATIONS = 1000

# The number of bin combinations is bounded, so a fixed partition count suits any input size.
FIT_PARTITIONS = 8


@dataclass(frozen=True)
class BinnedFeature:
    """A column expression that assigns each row to one of ``size`` zero-indexed bins."""

    bin: Column
    size: int


def bin_feature(value: Column, lower_bound: int, upper_bound: int) -> BinnedFeature:
    """Bin a value by its floor, clamped to the given bounds. Nulls go in a separate bin."""
    clamped = least(
        greatest(floor(value.cast("double")), lit(lower_bound)), lit(upper_bound)
    )
    bin_index = when(value.isNull(), 0).otherwise(clamped - lower_bound + 1)
    return BinnedFeature(bin_index.cast("int"), upper_bound - lower_bound + 2)


@dataclass(frozen=True)
class Scorecard:
    """A fitted model whose log odds are the intercept (``base``) plus per-bin weights (``points``)."""

    features: Sequence[BinnedFeature]
    base: float
    points: Sequence[list[float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[BinnedFeature], label: Column
    ) -> "Scorecard":
        """Fit a model to a boolean label, falling back to a smoothed base rate if a class is missing."""
        bin_cols = [
            feature.bin.alias(f"bin_{index}") for index, feature in enumerate(features)
        ]
        one_hot = [
            _one_hot_encode(f"bin_{index}", feature.size)
            for index, feature in enumerate(features)
        ]
        weighted_df = materialize(
            train_df.groupBy(label.cast("double").alias("label"), *bin_cols)
            .count()
            .repartition(FIT_PARTITIONS)
            .select(
                "label", "count", array_to_vector(concat(*one_hot)).alias("features")
            )
        )
        label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            return cls(
                [],
                math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)),
                [],
            )

        model = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_EXAMPLES / sum(label_counts.values()),
            maxIter=MAX_ITERATIONS,
        ).fit(weighted_df)
        # Round for reproducibility: the least significant digits depend on task completion order.
        weights = iter(model.coefficients.toArray().round(DECIMALS).tolist())
        points = [[next(weights) for _ in range(feature.size)] for feature in features]
        return cls(features, round(model.intercept, DECIMALS), points)

    def probability(self) -> Column:
        """Return the predicted probability as a column. Requires the features' input columns."""
        log_odds = lit(self.base)
        for feature, points in zip(self.features, self.points, strict=True):
            log_odds += lit(points)[feature.bin]
        return 1 / (1 + exp(-log_odds))


def _one_hot_encode(bin_column: str, size: int) -> Column:
    """One-hot encode a bin index by slicing an array of zeros with a single 1.0 at its center."""
    zeros = array_repeat(lit(0.0), size - 1)
    return F.slice(concat(zeros, lit([1.0]), zeros), size - col(bin_column), size)
