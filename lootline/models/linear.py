"""Linear and logistic models, fitted with Spark ML, saved as weight tables and scored as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit

from lootline.sinks.warehouse import Warehouse
from lootline.sources.literals import create_literal_df

# Ridge penalty strength as an equivalent number of examples, so its effect shrinks as the training set grows.
PRIOR_EXAMPLES = 5.0
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. If ``is_trained`` is false, these are fallback values."""

    intercept: float
    weights: Mapping[str, float]
    is_trained: bool = False

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of a row's features."""
        return sum(
            (col(feature) * weight for feature, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert :meth:`value` from log odds to a probability."""
        return 1 / (1 + exp(-self.value()))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Overwrite the table ``name`` with this model."""
        terms = [
            (*term, self.is_trained)
            for term in [(_INTERCEPT, self.intercept), *self.weights.items()]
        ]
        schema = "feature string, weight double, is_trained boolean"
        warehouse.replace(name, create_literal_df(warehouse.spark, terms, schema))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Self:
        """Load a model written by :meth:`save`."""
        terms = warehouse.table(name).collect()
        weights = {term.feature: term.weight for term in terms}
        return cls(weights.pop(_INTERCEPT), weights, terms[0].is_trained)


def fit_linear(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    family: Literal["gaussian", "binomial"],
    default: LinearModel,
) -> LinearModel:
    """Fit a model predicting ``label`` from ``features``. Return ``default`` if there are fewer than two distinct labels."""
    labelled = examples.select(*features, label.cast("double").alias("label"))
    training = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    training = training.select("features", "label").persist()
    try:
        num_examples, has_distinct_labels = training.agg(
            count("*"), F.min("label") < F.max("label")
        ).first()
        if not has_distinct_labels:
            return default
        model = GeneralizedLinearRegression(
            family=family, regParam=PRIOR_EXAMPLES / num_examples, tol=1e-4
        ).fit(training)
    finally:
        training.unpersist()
    weights = dict(zip(features, map(float, model.coefficients), strict=True))
    return LinearModel(model.intercept, weights, is_trained=True)
