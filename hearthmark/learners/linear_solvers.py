"""Solve linear models from their normal equations, whose size is independent of the row count.

``gram`` is the Gram matrix X'X and ``xty`` is X'y. The first column of X is all ones; its
coefficient is the intercept, which is excluded from all penalties and norms.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from hearthmark.runtime import DataError

# With unit-norm columns, rounding error turns zero eigenvalues into values of about 1e-15.
_RANK_TOLERANCE = 1e-12
_OPTIMALITY_TOLERANCE = 1e-9
_SWEEPS_PER_ROUND = 4
_MAX_ROUNDS = 1000


class Products(NamedTuple):
    """A symmetric Gram matrix whose trailing columns one-hot encode a single categorical feature.

    The levels are mutually exclusive, so their block is stored as just its ``diagonal``. ``rows``
    holds the full rows of the leading columns. Memory and time are linear in the number of levels.
    """

    rows: np.ndarray
    diagonal: np.ndarray

    @property
    def leading(self) -> int:
        return len(self.rows)

    def squares(self) -> np.ndarray:
        return np.concatenate([self.rows.diagonal(), self.diagonal])

    def times(self, vector: np.ndarray) -> np.ndarray:
        head, tail = np.split(vector, [self.leading])
        tail_product = head @ self.rows[:, self.leading :] + self.diagonal * tail
        return np.concatenate([self.rows @ vector, tail_product])

    def only(self, mask: np.ndarray) -> "Products":
        head, tail = np.split(mask, [self.leading])
        return Products(self.rows[head][:, mask], self.diagonal[tail])

    def plus_diagonal(self, values: np.ndarray) -> "Products":
        head, tail = np.split(values, [self.leading])
        return Products(
            self.rows + head[:, None] * np.eye(*self.rows.shape), self.diagonal + tail
        )

    def level_means(self) -> np.ndarray:
        return self.rows[:, self.leading :] / self.diagonal

    def reduced(self) -> np.ndarray:
        """Return the Schur complement: the leading block with the levels regressed out."""
        leading_block, cross_block = np.hsplit(self.rows, [self.leading])
        return leading_block - self.level_means() @ cross_block.T

    def solve(
        self, rhs: np.ndarray, solve_reduced: Callable = np.linalg.solve
    ) -> np.ndarray:
        """Solve the system for a right-hand side vector, or for each column of a matrix."""
        means, (head, tail) = self.level_means(), np.split(rhs, [self.leading])
        leading_coefs = solve_reduced(self.reduced(), head - means @ tail)
        return np.concatenate(
            [leading_coefs, (tail.T / self.diagonal).T - means.T @ leading_coefs]
        )


def rank(gram: Products) -> int:
    """Return the number of linearly independent columns, excluding the intercept."""
    eigenvalues, _ = _scaled_eigendecomposition(gram)
    return int((eigenvalues > _RANK_TOLERANCE).sum()) + len(gram.diagonal) - 1


def solve_min_norm(gram: Products, xty: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares solution."""
    eigenvalues, eigenvectors = _scaled_eigendecomposition(gram)
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    inverse = (
        eigenvectors[:, is_nonzero]
        / eigenvalues[is_nonzero]
        @ eigenvectors[:, is_nonzero].T
    )
    solution = gram.solve(xty, lambda _, reduced_rhs: inverse @ reduced_rhs)
    null_space = np.vstack(
        [
            eigenvectors[:, ~is_nonzero],
            -gram.level_means().T @ eigenvectors[:, ~is_nonzero],
        ]
    )
    solution -= null_space @ np.linalg.lstsq(null_space[1:], solution[1:])[0]
    return np.where(gram.squares() > 0, solution, 0)


def add_ridge_penalty(gram: Products, l2: float) -> Products:
    return gram.plus_diagonal(_penalty_vector(gram, l2))


def solve_elastic_net(
    gram: Products,
    xty: np.ndarray,
    l1: float,
    l2: float,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise w'Gw / 2 - w'X'y + l1 * ||w||_1 + l2 * ||w||_2^2 / 2. Requires l1 > 0 or l2 > 0.

    Coordinate descent selects the active set, and the equations are then solved directly on it.
    This avoids the thousands of sweeps that nearly collinear columns would otherwise need.
    """
    if not l1:
        return add_ridge_penalty(gram, l2).solve(xty)
    hessian = add_ridge_penalty(gram, l2).plus_diagonal(
        _RANK_TOLERANCE * gram.squares()
    )
    penalties = _penalty_vector(gram, l1)
    weights = np.zeros(len(xty)) if warm_start is None else warm_start.copy()
    for _ in range(_MAX_ROUNDS):
        for _ in range(_SWEEPS_PER_ROUND):
            _coordinate_descent_sweep(hessian, xty, penalties, weights)
        _solve_active_set(hessian, xty, penalties, weights)
        inactive_gradient = np.abs(xty - hessian.times(weights))[weights == 0]
        if (inactive_gradient <= l1 + _OPTIMALITY_TOLERANCE * np.abs(xty).max()).all():
            return weights
    raise DataError("The penalised fit did not converge.")


def _penalty_vector(gram: Products, penalty: float) -> np.ndarray:
    return penalty * (np.arange(gram.rows.shape[1]) > 0)


def _scaled_eigendecomposition(gram: Products) -> tuple[np.ndarray, np.ndarray]:
    """Eigendecompose the Schur complement with unit-norm columns, then unscale the eigenvectors."""
    squared_norms = gram.rows.diagonal()
    scale = np.sqrt(np.where(squared_norms > 0, squared_norms, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reduced() / np.outer(scale, scale))
    return eigenvalues, eigenvectors / scale[:, None]


def _coordinate_descent_sweep(
    hessian: Products, xty: np.ndarray, l1: np.ndarray, weights: np.ndarray
) -> None:
    neg_gradient = xty - hessian.times(weights)
    levels = slice(hessian.leading, None)
    for j in np.flatnonzero(
        ((weights != 0) | (np.abs(neg_gradient) > l1))[: hessian.leading]
    ):
        rho = neg_gradient[j] + hessian.rows[j, j] * weights[j]
        new_weight = (rho - max(-l1[j], min(l1[j], rho))) / hessian.rows[j, j]
        neg_gradient -= (new_weight - weights[j]) * hessian.rows[j]
        weights[j] = new_weight
    rho = neg_gradient[levels] + hessian.diagonal * weights[levels]
    weights[levels] = (rho - rho.clip(-l1[levels], l1[levels])) / hessian.diagonal


def _solve_active_set(
    hessian: Products, xty: np.ndarray, l1: np.ndarray, weights: np.ndarray
) -> None:
    """Minimise in place over the active set with signs fixed, dropping weights that reach 0."""
    while True:
        is_active = (weights != 0) | (l1 == 0)
        active = np.flatnonzero(is_active)
        current = weights[is_active]
        optimum = hessian.only(is_active).solve(
            xty[active] - l1[active] * np.sign(current)
        )
        sign_flips = np.flatnonzero(l1[active] * current * optimum < 0)
        if not len(sign_flips):
            weights[active] = optimum
            return
        step_sizes = current[sign_flips] / (current[sign_flips] - optimum[sign_flips])
        weights[active] += step_sizes.min() * (optimum - current)
        weights[active[sign_flips[step_sizes.argmin()]]] = 0
