"""Poisson pseudo-maximum likelihood (PPML) with entity and period effects, allowing zero outcomes.

Given the other parameters, each entity's effect has a closed form. Newton's method then runs on
the period effects and the slope alone, and each step is one pass over the packed entities.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, avg, col

from shiftgauge.errors import NotConvergedError, NotIdentifiedError
from shiftgauge.functions.distributions import is_positive_definite
from shiftgauge.operators.blocks import CELLS, Block, pack, sum_blocks
from shiftgauge.operators.normal_equations import (
    absorb_periods,
    solve_periods,
    within_scatter,
)
from shiftgauge.session import checkpoint


class PoissonFit(NamedTuple):
    """Estimation sample counts, slope estimate, deviance at the optimum and iteration count."""

    n_cells: int
    n_zero_cells: int
    n_entities: int
    estimate: float
    deviance: float
    iterations: int


def fit_poisson(
    cells: DataFrame,
    outcome: str,
    regressor: str,
    entity: str,
    period: str,
    tolerance: float = 1e-6,
    max_iterations: int = 60,
) -> PoissonFit:
    """Fit `outcome` >= 0 as exp(entity effect + period effect + slope * regressor).

    Expects one row per entity and integer `period`. Entities and periods without a positive
    outcome are dropped, since their effects have no finite optimum.
    """
    cells = checkpoint(
        cells.select(entity, period, outcome, regressor).toDF("id", "period", "y", "x")
    )
    period_means = sorted(cells.groupBy("period").agg(avg("y")).collect())
    zero_periods = [period_id for period_id, mean in period_means if mean == 0]
    if len(zero_periods) == len(period_means):
        raise NotIdentifiedError("no outcome is positive")
    periods, means = map(np.array, zip(*(row for row in period_means if row[1] > 0)))
    packed = pack(
        cells.filter(~col("period").isin(zero_periods)), ["id"], ["period", "y", "x"]
    )
    packed = checkpoint(packed.filter(array_max(f"{CELLS}.y") > 0))

    n_params = 1 + len(periods)
    shapes = {
        "gradient": (n_params,),
        "hessian": (n_params, n_params),
        "deviance": (),
        "counts": (4,),
    }
    params = np.append(0.0, np.log(means / means.max()))
    step = 0.0
    best_deviance = np.inf
    for iteration in range(1, max_iterations + 1):
        sums = sum_blocks(packed, partial(_derivatives, periods, params + step), shapes)
        *counts, outcome_sum = sums["counts"]
        if not sums["deviance"] <= best_deviance + 1e-12 * outcome_sum:
            step = step / 2
            continue
        params = params + step
        best_deviance = float(sums["deviance"])
        step = _newton_step(sums["hessian"], sums["gradient"])
        decrement = step @ sums["gradient"]
        # Convergence is quadratic, so the error after this final step is of order step squared.
        if abs(step[0]) <= tolerance and decrement <= tolerance**2 * outcome_sum:
            estimate = float(params[0] + step[0])
            deviance = max(float(best_deviance - decrement), 0.0)
            return PoissonFit(*map(round, counts), estimate, deviance, iteration)
    raise NotConvergedError(
        f"the Poisson fit did not converge in {max_iterations} iterations"
    )


def _newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Compute the Newton step for [slope, period effects], eliminating the period block first."""
    effects, schur_complement = absorb_periods(hessian, 1)
    if not is_positive_definite(schur_complement, hessian[0, :1]):
        raise NotIdentifiedError("the effects explain the regressor")
    slope_step = (gradient[0] - effects[:, 0] @ gradient[1:]) / schur_complement[0, 0]
    period_only_step = solve_periods(hessian[1:, 1:], gradient[1:, None])
    return np.append(slope_step, (period_only_step - effects * slope_step)[:, 0])


def _derivatives(periods: np.ndarray, parameters: np.ndarray, block: Block) -> dict:
    """Compute a block's gradient, Hessian and deviance terms, with entity effects profiled out."""
    idx = np.searchsorted(periods, block["period"])
    x = block["x"]
    y = block["y"]
    with np.errstate(all="ignore"):
        unscaled_mu = np.exp(parameters[1:][idx] + parameters[0] * x)
        mu = unscaled_mu * (block.totals(y) / block.totals(unscaled_mu))[block.owner]
        hessian, _ = within_scatter(block, x[None, :], idx, mu, len(periods))
        deviance = 2 * np.sum(np.where(y > 0, y * np.log(y / mu), 0.0) - (y - mu))
    return {
        "gradient": np.append(x @ (y - mu), np.bincount(idx, y - mu, len(periods))),
        "hessian": hessian,
        "deviance": deviance,
        "counts": np.array([len(y), np.sum(y == 0), block.size, y.sum()]),
    }
