"""SetSketch registers (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each set element generates exponentially spaced points that are assigned to random registers. A
register stores the rounded and clipped logarithm of its minimum point in one byte. The sketch of a
union is the element-wise maximum of the input sketches, and the probability that two sets have an
equal register is at least their Jaccard similarity.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np

# With these parameters, one byte covers cardinalities from one to a few hundred million.
BASE, RATE = 1.1, 20.0

_CHUNK_ELEMENTS = 2**16
_LIKELIHOOD_GRID = np.linspace(0, 1, 101)
_EPSILON = 1e-300

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


@dataclass(frozen=True)
class SetSketch:
    size: int = 256

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Compute the registers for a set of 64-bit hashes, sketching large sets in chunks."""
        starts = range(0, len(elements), _CHUNK_ELEMENTS)
        sketches = (
            self._of_part(elements[start : start + _CHUNK_ELEMENTS]) for start in starts
        )
        return reduce(np.maximum, sketches, np.zeros(self.size, np.uint8))

    def band_width(self, similarity: float, miss_rate: float) -> int:
        """Return the widest LSH band whose false negative rate is at most ``miss_rate``."""
        widths = range(1, self.size + 1)
        return max(
            (w for w in widths if (1 - similarity**w) ** (self.size // w) <= miss_rate),
            default=1,
        )

    def _of_part(self, elements: np.ndarray) -> np.ndarray:
        """Sketch one chunk, sampling each element's points until they cannot lower any minimum."""
        minima = np.full(self.size, np.inf)
        states = elements
        last_points = np.zeros(len(elements))
        steps = _STEP * np.arange(
            1, 2 + 8 * self.size // len(elements), dtype=np.uint64
        )
        while len(states):
            bits = mix_bits(steps[:, None] + states)
            spacings = -np.log(((bits >> 11).astype(np.int64) + 0.5) * 2.0**-53)
            points = last_points + np.cumsum(spacings, axis=0)
            register_indices = ((bits & 0xFFFFFF) * self.size >> 24).astype(np.intp)
            np.minimum.at(minima, register_indices.ravel(), points.ravel())
            is_active = points[-1] < minima.max()
            states = states[is_active] + steps[-1]
            last_points = points[-1, is_active]
        exponents = 1 - np.log(minima / (RATE * self.size) + _EPSILON) / math.log(BASE)
        return exponents.clip(0, 255).astype(np.uint8)


class JointEstimate:
    """Maximum-likelihood estimate of pairwise Jaccard similarity from sketches and set sizes.

    Uses the counts of left registers that are higher, lower and equal, which is more informative
    than the equal count alone. Each row is a sketch; a single left row is broadcast to all right
    rows.
    """

    def __init__(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._higher = (left > right).sum(axis=1, keepdims=True)
        self._lower = (left < right).sum(axis=1, keepdims=True)
        self._equal = right.shape[1] - self._higher - self._lower
        self._left_share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self._most = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )
        log_likelihoods = self._log_likelihood(self._most[:, None] * _LIKELIHOOD_GRID)
        self._best = log_likelihoods.max(axis=1)
        self.similarity = self._most * _LIKELIHOOD_GRID[log_likelihoods.argmax(axis=1)]

    def may_reach(self, threshold: float, num_stddevs: float = 6.0) -> np.ndarray:
        """Return False where set sizes or a likelihood-ratio test rule out ``threshold``."""
        at_threshold = self._log_likelihood(np.minimum(threshold, self._most)[:, None])[
            :, 0
        ]
        is_plausible = 2 * (self._best - at_threshold) <= num_stddevs**2
        return (self._most >= threshold) & (
            is_plausible | (self.similarity >= threshold)
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def probability_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive = size_fraction - (1 - size_fraction) * similarity
            return np.maximum(
                -np.log1p(-exclusive * (BASE - 1) / BASE) / math.log(BASE), _EPSILON
            )

        p_higher = probability_higher(self._left_share)
        p_lower = probability_higher(1 - self._left_share)
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + self._equal * np.log(np.maximum(1 - p_higher - p_lower, _EPSILON))
        )
