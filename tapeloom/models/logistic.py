"""Logistic regression trained with MLlib and scored with a native column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MODEL_SCHEMA = "intercept double, weights map<string, double>"

# Keeps the weights finite when a feature separates the labels perfectly.
REGULARIZATION = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with weights keyed by feature column. An empty model always predicts 0.5."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> "LogisticModel":
        """Fit a model for a boolean ``label``. Return an empty model unless both classes are present."""
        min_label, max_label = examples.agg(F.min(label), F.max(label)).first()
        if min_label == max_label:
            return cls({})
        training_set = examples.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
        fitted = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training_set)
        return cls(
            dict(zip(features, fitted.coefficients.toArray().tolist())),
            fitted.intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by ``save``."""
        saved = spark.read.schema(_MODEL_SCHEMA).json(path).first()
        return cls(saved.weights, saved.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder, as one line of JSON."""
        weights = F.create_map(
            *[F.lit(item) for pair in self.weights.items() for item in pair]
        )
        single_row = spark.range(1, numPartitions=1)
        single_row.select(
            F.lit(self.intercept).alias("intercept"), weights.alias("weights")
        ).write.json(path)

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
