"""Feed-forward neural networks with categorical embeddings and ReLU hidden layers."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from hearthmark.models.ensemble import Ensemble, level_indices, standardise
from hearthmark.operators import recipes
from hearthmark.operators.fold_statistics import Scaling


class Layer(NamedTuple):
    """A dense layer. ``weights`` has one row per output unit."""

    weights: np.ndarray
    biases: np.ndarray


def forward(layers: list[Layer], activations: np.ndarray) -> np.ndarray:
    for layer in layers[:-1]:
        activations = activations @ layer.weights.T
        activations += layer.biases
        np.maximum(activations, 0, out=activations)
    return activations @ layers[-1].weights[0] + layers[-1].biases[0]


@dataclass(frozen=True)
class Network:
    target_mean: float
    target_std: float
    numbers: dict[str, Scaling]
    levels: dict[str, list[str]]
    vectors: dict[str, np.ndarray]
    layers: list[Layer]

    @classmethod
    def from_checkpoint(cls, row: pa.StructScalar) -> Self:
        checkpoint = row.as_py()
        return cls(
            checkpoint["target_mean"],
            checkpoint["target_std"],
            {
                n["feature"]: Scaling(n["fill"], n["center"], n["spread"])
                for n in checkpoint["numbers"]
            },
            {c["feature"]: c["levels"] for c in checkpoint["categories"]},
            {c["feature"]: np.array(c["vectors"]) for c in checkpoint["categories"]},
            [
                Layer(np.array(layer["weights"]), np.array(layer["biases"]))
                for layer in checkpoint["layers"]
            ],
        )

    def to_checkpoint(self) -> dict:
        return {
            "target_mean": self.target_mean,
            "target_std": self.target_std,
            "numbers": [
                {"feature": name, **scaling._asdict()}
                for name, scaling in self.numbers.items()
            ],
            "categories": [
                {
                    "feature": name,
                    "levels": levels,
                    "vectors": self.vectors[name].tolist(),
                }
                for name, levels in self.levels.items()
            ],
            "layers": [
                {"weights": w.tolist(), "biases": b.tolist()} for w, b in self.layers
            ],
        }

    @property
    def features(self) -> list[str]:
        return [*self.numbers, *self.levels]

    def encode(self, feature: str, values: pa.Array) -> np.ndarray:
        if feature in self.numbers:
            return standardise(values, *self.numbers[feature])
        embeddings = self.vectors[feature]
        padded_embeddings = np.vstack([embeddings, np.zeros(embeddings.shape[1])])
        return padded_embeddings[level_indices(values, self.levels[feature])]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return forward(self.layers, inputs) * self.target_std + self.target_mean


class NetworkEnsemble(Ensemble):
    table = "network_checkpoints"
    model_type = Network
    base_recipe = recipes.NETWORK_RECIPE
