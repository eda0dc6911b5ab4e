"""Regression trees on binned features, and the train/test split by aircraft."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.runtime import materialize

HELD_OUT_SUFFIXES = ("0", "1", "2")


def is_held_out() -> Column:
    """Return whether a row is in the holdout set. Splitting by aircraft prevents train/test leakage."""
    return F.substring("icao24", -1, 1).isin(*HELD_OUT_SUFFIXES)


@dataclass(frozen=True)
class BinnedTree:
    """Regression tree that predicts the mean label, which is a probability for binary labels."""

    features: Mapping[str, Column]
    tree: DecisionTreeRegressionModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        depth: int = 6,
    ) -> "BinnedTree":
        """Fit a tree on all rows with a non-null label, scanning the input once.

        Rows with identical bins are aggregated into one weighted example with their mean label. This preserves
        every split's gain and makes the cost of each training pass independent of the input size.
        """
        train_df = materialize(
            df.select(
                *(value.alias(name) for name, value in features.items()),
                label.cast("double").alias("label")
            )
            .groupBy(*features)
            .agg(F.avg("label").alias("label"), F.count("label").alias("weight"))
            .filter(F.col("weight") > 0)
        )
        if train_df.isEmpty():
            return cls(features, None)
        regressor = DecisionTreeRegressor(
            maxDepth=depth,
            maxBins=64,
            weightCol="weight",
            minWeightFractionPerNode=0.002,
        )
        return cls(
            features,
            regressor.fit(
                train_df.withColumn("features", array_to_vector(F.array(*features)))
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is 0 if the training set was empty."""
        if self.tree is None:
            return df.withColumn("prediction", F.lit(0.0))
        features_df = df.withColumn(
            "features", array_to_vector(F.array(*self.features.values()))
        )
        return self.tree.transform(features_df).drop("features")
