"""Weighted blending of saved ensembles into a single price prediction."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.functions.columns import is_positive
from hearthmark.functions.errors import PREDICTION
from hearthmark.learners.base import Predictor
from hearthmark.models.ensemble import Ensemble
from hearthmark.models.linear import LinearEnsemble
from hearthmark.models.network import NetworkEnsemble
from hearthmark.models.trees import TreeEnsemble
from hearthmark.operators.blending import validate_weights, weighted_sum
from hearthmark.operators.guards import with_assertion
from hearthmark.runtime import DataError, run_concurrently, spread
from hearthmark.schema import KEY

ENSEMBLES = {"linear": LinearEnsemble, "tree": TreeEnsemble, "network": NetworkEnsemble}

# Weight of each model type in the final blend of log prices.
SAVED_MODEL_WEIGHTS = {"linear": 0.4, "tree": 0.275, "network": 0.325}


@dataclass(frozen=True)
class Blend:
    components: Mapping[str, Predictor]
    weights: Mapping[str, float]

    def __post_init__(self):
        validate_weights(self.weights, self.components)
        ensembles = [
            model for model in self.components.values() if isinstance(model, Ensemble)
        ]
        if len({tuple(ensemble.models) for ensemble in ensembles}) > 1:
            raise DataError(
                "The components of the blend have models for different folds."
            )

    @classmethod
    def load(
        cls, spark: SparkSession, models_dir: str, weights: Mapping[str, float]
    ) -> Self:
        """Load a blend of the linear, tree and network checkpoints in ``models_dir``."""
        validate_weights(weights, ENSEMBLES)
        loaders = [partial(ENSEMBLES[name].load, spark, models_dir) for name in weights]
        return cls(dict(zip(weights, run_concurrently(spark, loaders))), weights)

    def price(self, df: DataFrame, key_cols: tuple[str, ...] = (KEY,)) -> DataFrame:
        """Add ``<component>_log``, ``prediction_log`` and ``prediction_price``.

        The query fails unless every predicted price is finite and positive.
        """
        df = spread(df)
        for name, component in self.components.items():
            df = component.predict(df, f"{name}_log", key_cols)
        blended = weighted_sum(
            [F.col(f"{name}_log") for name in self.weights], self.weights.values()
        )
        priced_df = df.withColumn(PREDICTION, blended).withColumn(
            "price", F.exp(PREDICTION)
        )
        price = with_assertion(
            F.col("price"), is_positive("price"), "A price is not finite and positive"
        )
        return priced_df.withColumn("prediction_price", price).drop("price")
