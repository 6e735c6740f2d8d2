"""Per-ticker GARCH(1,1) models (Bollerslev, 1986) with variance targeting.

With squared returns scaled to a mean of 1, the conditional variance is ``1 + alpha * s``, where
``s`` is the beta-decayed sum of earlier squared returns' excess over 1. One pass over a series per
beta can therefore be reused for every alpha, making grid search cheap. Unlike gradient methods, it
does not get stuck in the secondary local maximum that these likelihoods often have.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from barmill.indicators.series import (
    has_nonzero_return,
    get_plausible_returns,
    build_return_vectors,
)
from barmill.operators.vectors import summarise_per_ticker

MAX_PERSISTENCE = 0.999

# Initial grid size for each parameter, and the number of refinements around the best point.
_BETA_POINTS, _ALPHA_POINTS = 31, 9
_GRID_REFINEMENTS = 3
_REFINEMENT_OFFSETS = np.array([-2, -1, 0, 1, 2])


def fit_garch(prices: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return parameters, log-likelihood and next-bar volatility per ticker with a nonzero return."""
    return summarise_per_ticker(
        build_return_vectors(get_plausible_returns(prices), min_returns).filter(
            has_nonzero_return()
        ),
        _fit,
        "returns int, alpha double, beta double, log_likelihood double, next_volatility double",
    )


def _fit(returns: np.ndarray) -> tuple:
    """Maximise the Gaussian likelihood of one series, using grids densest near their bounds."""
    scale = np.mean(returns**2)
    scaled_squares = returns**2 / scale

    def beta_at(position: np.ndarray) -> np.ndarray:
        return np.minimum(1 - (1 - MAX_PERSISTENCE) ** position, MAX_PERSISTENCE)

    def optimise_alphas(betas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        excess = _decayed_excess(scaled_squares, betas)[:, None, :-1]
        max_alpha = np.maximum(MAX_PERSISTENCE - betas[:, None] - 1e-12, 0)

        def alpha_at(position: np.ndarray) -> np.ndarray:
            return max_alpha * np.sin(position * np.pi / 2) ** 2

        def log_likelihood_at(position: np.ndarray) -> np.ndarray:
            variance = 1 + alpha_at(position)[:, :, None] * excess
            return -0.5 * (np.log(variance) + scaled_squares / variance).sum(axis=2)

        position, best_scores = _maximise(log_likelihood_at, len(betas), _ALPHA_POINTS)
        return alpha_at(position)[:, 0], best_scores

    position, _ = _maximise(
        lambda grid: optimise_alphas(beta_at(grid[0]))[1][None], 1, _BETA_POINTS
    )
    betas = beta_at(position[0])
    (alpha,), (scaled_log_likelihood,) = optimise_alphas(betas)
    log_likelihood = scaled_log_likelihood - 0.5 * len(returns) * np.log(scale)
    next_variance = scale * (1 + alpha * _decayed_excess(scaled_squares, betas)[0, -1])
    return len(returns), alpha, betas[0], log_likelihood, np.sqrt(next_variance)


def _decayed_excess(scaled_squares: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Compute ``s`` per beta before each return and after the last, in log2(n) vectorised steps."""
    sums = np.tile(np.concatenate([[0], scaled_squares - 1]), (len(betas), 1))
    shift = 1
    while shift < sums.shape[1]:
        sums[:, shift:] += betas[:, None] ** shift * sums[:, :-shift]
        shift *= 2
    return sums


def _maximise(
    objective: Callable[[np.ndarray], np.ndarray], num_problems: int, num_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batched grid search on [0, 1]; return the best positions (column vector) and scores."""
    grid = np.tile(np.linspace(0, 1, num_points), (num_problems, 1))
    step = 1 / (num_points - 1)
    for _ in range(1 + _GRID_REFINEMENTS):
        scores = objective(grid)
        best_positions = np.take_along_axis(
            grid, scores.argmax(axis=1)[:, None], axis=1
        )
        step /= 3
        grid = np.clip(best_positions + step * _REFINEMENT_OFFSETS, 0, 1)
    return best_positions, scores.max(axis=1)
