"""Newton-CG solver for ridge-penalized logistic regression that avoids materializing the full Hessian.

Tiny score differences can change which units are matched, so the fit must fully converge, even when covariates
differ in scale by a factor of a million or occur in only one arm. Newton's method converges in under ten
iterations. Each step is solved by conjugate gradients using Hessian-vector products, with the Hessian's diagonal
blocks as the preconditioner. Memory is therefore linear in the number of covariates. If they all fit in a single
block, the preconditioner alone gives the exact step.

Solvers are generators that yield a ``SolverRequest`` and receive its sums over all units, so multiple models can
share a single pass over the data.
"""

import sys
from collections.abc import Generator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_WIDTH = 256
MAX_STEPS = 100
# Convergence is quadratic, so once the per-unit gain is this small, any further step is within rounding error.
GAIN_TOLERANCE = 1e-13


def _block_slices(size: int) -> list[slice]:
    return [
        slice(start, min(start + BLOCK_WIDTH, size))
        for start in range(0, size, BLOCK_WIDTH)
    ]


class SolverRequest(NamedTuple):
    """A request to evaluate the model at ``beta``.

    Computes the Hessian-vector product if ``direction`` is set, otherwise the loss, gradient and diagonal Hessian blocks.
    """

    beta: np.ndarray
    direction: np.ndarray | None = None

    def sums(
        self, x: np.ndarray, treated: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Return the partial sums for a batch of units as a flat vector."""
        margin = x @ self.beta
        loss_if_treated = np.logaddexp(0, -margin)
        loss_if_untreated = np.logaddexp(0, margin)
        p = np.exp(-loss_if_treated)
        q = np.exp(-loss_if_untreated)
        hessian_weights = weight * p * q
        if self.direction is not None:
            return (hessian_weights * (x @ self.direction)) @ x
        loss = weight @ np.where(treated, loss_if_treated, loss_if_untreated)
        # Express each block as A.T @ A, which is symmetric, so only one triangle has to be computed.
        weighted_x = x * np.sqrt(hessian_weights)[:, None]
        blocks = [
            (weighted_x[:, cols].T @ weighted_x[:, cols]).ravel()
            for cols in _block_slices(len(self.beta))
        ]
        return np.concatenate(
            [[loss], (weight * np.where(treated, -q, p)) @ x, *blocks]
        )


type Solver[Result] = Generator[SolverRequest, np.ndarray, Result]


class _NewtonIterate(NamedTuple):
    beta: np.ndarray
    loss: float
    gradient: np.ndarray
    inverse_blocks: list[np.ndarray]

    def preconditioned(self, vector: np.ndarray) -> np.ndarray:
        parts = [
            inverse @ vector[block_slice]
            for inverse, block_slice in zip(
                self.inverse_blocks, _block_slices(len(vector))
            )
        ]
        return np.concatenate(parts)


def _evaluate_objective(beta: np.ndarray, ridge: np.ndarray) -> Solver[_NewtonIterate]:
    (loss,), gradient, flat_blocks = np.split(
        (yield SolverRequest(beta)), [1, 1 + len(beta)]
    )
    inverse_blocks = []
    for block_slice in _block_slices(len(beta)):
        penalty = np.diag(ridge[block_slice])
        block = penalty + flat_blocks[: penalty.size].reshape(penalty.shape)
        flat_blocks = flat_blocks[penalty.size :]
        scale = np.outer(np.sqrt(np.diag(block)), np.sqrt(np.diag(block)))
        inverse_blocks.append(np.linalg.pinv(block / scale, hermitian=True) / scale)
    return _NewtonIterate(
        beta, loss + ridge @ beta**2 / 2, gradient + ridge * beta, inverse_blocks
    )


def _solve_newton_step(
    iterate: _NewtonIterate, ridge: np.ndarray, n_units: int
) -> Solver[np.ndarray]:
    """Solve ``H @ step = gradient`` by preconditioned conjugate gradients, tightening the tolerance near the optimum."""
    residual = iterate.gradient
    direction = iterate.preconditioned(iterate.gradient)
    if len(iterate.inverse_blocks) == 1:
        return direction
    step = np.zeros_like(direction)
    residual_norm_sq = residual @ direction
    tolerance = residual_norm_sq * np.clip(residual_norm_sq / n_units, 1e-8, 1e-2)
    for _ in range(2 * len(step)):
        if residual_norm_sq <= tolerance:
            break
        hessian_product = (
            yield SolverRequest(iterate.beta, direction)
        ) + ridge * direction
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned_residual = iterate.preconditioned(residual)
        prev_residual_norm_sq = residual_norm_sq
        residual_norm_sq = residual @ preconditioned_residual
        direction = (
            preconditioned_residual
            + residual_norm_sq / prev_residual_norm_sq * direction
        )
    return step


def minimize_log_loss(ridge: np.ndarray, n_units: int) -> Solver[np.ndarray]:
    """Find the coefficients that minimize the log loss plus the L2 penalty ``ridge @ beta**2 / 2``.

    Starts from zero and backtracks by halving any step that does not reduce the loss.
    """
    iterate = yield from _evaluate_objective(np.zeros(len(ridge)), ridge)
    step = yield from _solve_newton_step(iterate, ridge, n_units)
    for _ in range(MAX_STEPS):
        if step @ iterate.gradient < GAIN_TOLERANCE * n_units:
            return iterate.beta - step
        trial = yield from _evaluate_objective(iterate.beta - step, ridge)
        if trial.loss < iterate.loss:
            iterate, step = trial, (
                yield from _solve_newton_step(trial, ridge, n_units)
            )
        else:
            step = step / 2
    raise RuntimeError(f"the propensity model did not converge in {MAX_STEPS} steps")
