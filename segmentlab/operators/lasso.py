"""Exact active-set solver for small lasso problems.

Coordinate descent converges slowly on nearly collinear features. Here the active weights are
solved for jointly, so the number of steps depends only on the number of features.
"""

import math

import numpy as np

# Tolerance for the optimality conditions, relative to the norms of the target and the weights.
TOLERANCE = 1e-13

# Singular values up to this fraction of the largest are treated as zero (collinear features).
RANK_TOLERANCE = 1e-12

STEPS_PER_INPUT = 100


def lasso_weights(
    design_matrix: np.ndarray, target: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise half the squared error plus a per-weight L1 penalty.

    ``design_matrix`` must have unit-norm columns and no more columns than rows. Weights are
    returned only once they meet the optimality conditions; otherwise ArithmeticError is raised.
    """
    weights, signs = np.zeros((2, len(penalties)))
    for _ in range(STEPS_PER_INPUT * len(penalties) + 1):
        tolerance = TOLERANCE * (np.linalg.norm(target) + abs(weights).sum())
        correlations = design_matrix.T @ (target - design_matrix @ weights)
        violations = np.where(
            signs != 0,
            abs(correlations - penalties * signs),
            abs(correlations) - penalties,
        )
        if (violations <= tolerance).all():
            return weights
        if (violations[signs != 0] <= tolerance).all():
            signs[violations.argmax()] = np.sign(correlations[violations.argmax()])

        active = np.flatnonzero(signs)
        direction, max_step = _compute_search_direction(
            design_matrix[:, active],
            (correlations - penalties * signs)[active],
            tolerance,
        )
        shrinking = direction * signs[active] < 0
        steps_to_zero = -weights[active[shrinking]] / direction[shrinking]
        step_size = steps_to_zero.min(initial=max_step)
        weights[active] += step_size * direction
        dropped = active[shrinking][steps_to_zero <= step_size]
        weights[dropped] = signs[dropped] = 0
    raise ArithmeticError("the lasso has not reached its minimum")


def _compute_search_direction(
    design_matrix: np.ndarray, neg_gradient: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float]:
    """Return the search direction and the step size to the minimum for the current signs.

    With collinear features the penalty may decrease at no cost to the fit, giving an infinite step.
    """
    _, singular_values, vt = np.linalg.svd(design_matrix, full_matrices=False)
    projections = vt @ neg_gradient
    null_mask = singular_values <= RANK_TOLERANCE * singular_values[0]
    if np.linalg.norm(projections[null_mask]) > tolerance / 2:
        return projections[null_mask] @ vt[null_mask], math.inf
    return (
        projections[~null_mask] / singular_values[~null_mask] ** 2 @ vt[~null_mask],
        1.0,
    )
