"""L2-regularized linear and logistic regression with a few features and per-route effects, fit by Newton's method.

MLlib's coefficients vary in their last digits with partitioning. Here each iteration sums decimals, which is exact
and order-independent. Routes are feature-hashed into a fixed number of slots, which bounds the aggregation and
model size, needs no route vocabulary, and gives unseen routes zero effect.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    broadcast,
    col,
    exp,
    flatten,
    lit,
    pmod,
    posexplode,
    transform,
    xxhash64,
    zeroifnull,
)

_NUM_SLOTS = 1 << 15
_INTERCEPT_PENALTY = 0.01
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 25


class LinearModel(NamedTuple):
    """Model coefficients: `weights` holds the intercept, then one per feature; `effects` holds one per slot in `slots`."""

    features: Sequence[str]
    logistic: bool
    weights: Sequence[float]
    slots: Sequence[int] = ()
    effects: Sequence[float] = ()

    def to_json(self) -> str:
        """Serialize the model to JSON without loss of precision."""
        return json.dumps(self._asdict())

    @staticmethod
    def from_json(text: str) -> "LinearModel":
        """Deserialize a model from the output of `to_json`."""
        return LinearModel(**json.loads(text))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `slot` and `prediction` columns."""
        effects = pa.table(
            {
                "slot": pa.array(self.slots, pa.int64()),
                "effect": pa.array(self.effects, pa.float64()),
            }
        )
        terms = (
            col(feature) * weight
            for feature, weight in zip(self.features, self.weights[1:])
        )
        linear_predictor = sum(terms, zeroifnull("effect") + self.weights[0])
        return (
            df.withColumn("slot", pmod(xxhash64("route"), _NUM_SLOTS))
            .join(broadcast(df.sparkSession.createDataFrame(effects)), "slot", "left")
            .withColumn(
                "prediction",
                1 / (1 + exp(-linear_predictor)) if self.logistic else linear_predictor,
            )
        )


def _compute_slot_derivatives(
    model: LinearModel, training_df: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted slots with the gradient and negative Hessian of the log-likelihood for each."""
    prediction = col("prediction")
    num_weights = len(model.weights)
    inputs = array(lit(1.0), *model.features)
    variance = prediction * (1 - prediction) if model.logistic else lit(1.0)
    factors = array_prepend(
        transform(inputs, lambda x: x * variance), col("label") - prediction
    )
    outer_product = flatten(
        transform(factors, lambda factor: transform(inputs, lambda x: factor * x))
    )
    sums = (
        model.predict(training_df)
        .select("slot", "weight", posexplode(outer_product).alias("term", "value"))
        .groupBy("slot", "term")
        .agg(
            F.sum((col("weight") * col("value")).cast("decimal(28,12)"))
            .cast("double")
            .alias("sum")
        )
        .toArrow()
        .sort_by([("slot", "ascending"), ("term", "ascending")])
    )
    blocks = sums["sum"].to_numpy().reshape(-1, num_weights + 1, num_weights)
    return np.unique(sums["slot"].to_numpy()), blocks[:, 0], blocks[:, 1:]


def _newton_step(
    model: LinearModel, training_df: DataFrame, penalty: float
) -> tuple[LinearModel, float]:
    """Return the updated model and the largest absolute coefficient change.

    Slots are disjoint, so their Hessian block is diagonal and can be eliminated with a Schur complement.
    """
    slots, gradients, hessians = _compute_slot_derivatives(model, training_df)
    weights = np.array(model.weights)
    effects = np.array(model.effects or np.zeros(len(slots)))
    penalties = np.array([_INTERCEPT_PENALTY, *[penalty] * len(model.features)])
    cross_terms = hessians[:, 0]
    slot_diagonal = hessians[:, 0, 0] + penalty
    slot_gradients = gradients[:, 0] - penalty * effects
    weight_steps = np.linalg.solve(
        hessians.sum(axis=0)
        + np.diag(penalties)
        - (cross_terms.T / slot_diagonal) @ cross_terms,
        gradients.sum(axis=0)
        - penalties * weights
        - cross_terms.T @ (slot_gradients / slot_diagonal),
    )
    slot_steps = (slot_gradients - cross_terms @ weight_steps) / slot_diagonal
    updated_model = model._replace(
        weights=(weights + weight_steps).tolist(),
        slots=slots.tolist(),
        effects=(effects + slot_steps).tolist(),
    )
    return updated_model, max(np.abs(weight_steps).max(), np.abs(slot_steps).max())


def fit(
    training_df: DataFrame, features: Sequence[str], logistic: bool, penalty: float
) -> LinearModel:
    """Fit a model on materialized rows of `route`, the features, `label` and `weight`. Empty input gives zero weights.

    The L2 `penalty` is not scaled by row count, so its influence decreases as the dataset grows.
    """
    model = LinearModel(list(features), logistic, [0.0] * (len(features) + 1))
    for _ in range(0 if training_df.isEmpty() else _MAX_ITERATIONS):
        model, max_change = _newton_step(model, training_df, penalty)
        if max_change < _TOLERANCE or not logistic:
            break
    return model
