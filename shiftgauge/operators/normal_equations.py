"""Normal equations for period effects, shared by the fixed-effects estimators.

Entity effects are removed by demeaning within each entity. This leaves a system in the period
effects and a few variables, whose matrix is a sum over entities and can be aggregated across tasks.
"""

import numpy as np

from shiftgauge.operators.blocks import Block


def period_scatter(weights: np.ndarray, scale: np.ndarray | float = 1.0) -> np.ndarray:
    """Compute the cross-products of entity-demeaned period indicators.

    `weights` is an entity-by-period matrix. Each entity's term is multiplied by its `scale`.
    """
    matrix = -(weights.T * (scale / weights.sum(axis=1))) @ weights
    # Rows sum to zero. Deriving the diagonal from that avoids catastrophic cancellation.
    np.fill_diagonal(matrix, 0.0)
    np.fill_diagonal(matrix, -matrix.sum(axis=1))
    return matrix


def demean_by_entity(
    block: Block, variables: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the demeaned variables (one row per variable) and the weighted entity means."""
    # Shift by the entity's first cell so a variable constant within it becomes exactly zero.
    first = variables[:, np.searchsorted(block.owner, np.arange(block.size))]
    shifted = variables - first[:, block.owner]
    offsets = np.array([block.totals(weights * row) for row in shifted]) / block.totals(
        weights
    )
    return shifted - offsets[:, block.owner], first + offsets


def within_scatter(
    block: Block,
    variables: np.ndarray,
    positions: np.ndarray,
    weights: np.ndarray,
    n_periods: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted within-entity scatter matrix and the entity means.

    The matrix is ordered as [variables, period indicators]. `variables` has one row per variable
    and one column per cell.
    """
    centred, means = demean_by_entity(block, variables, weights)
    by_period = np.array(
        [np.bincount(positions, weights * row, n_periods) for row in centred]
    )
    period_matrix = period_scatter(block.matrix(positions, weights, n_periods))
    scatter = np.block(
        [[centred * weights @ centred.T, by_period], [by_period.T, period_matrix]]
    )
    return scatter, means


def absorb_periods(
    scatter: np.ndarray, n_variables: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each variable's period effects and the cross-products after partialling them out."""
    by_period = scatter[n_variables:, :n_variables]
    effects = solve_periods(scatter[n_variables:, n_variables:], by_period)
    return effects, scatter[:n_variables, :n_variables] - by_period.T @ effects


def solve_periods(period_matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve for period effects, returning one column per right-hand side.

    Effects are identified only up to a constant in each connected component of the panel. The
    pseudo-inverse picks one solution; all solutions give the same fitted values.
    """
    diagonal = np.diag(period_matrix)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1.0))[:, None]
    inverse = np.linalg.pinv(
        period_matrix / scale / scale.T, rcond=1e-12, hermitian=True
    )
    return inverse @ (rhs / scale) / scale
