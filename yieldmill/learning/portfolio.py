"""Minimum-variance portfolio of buy-signal companies, subject to a target yield and sector limits.

A company's return is modelled as its sector's return times its beta, plus idiosyncratic noise.
In that model each optimal weight is a clipped linear function of the company's yield and beta,
whose coefficients follow from two dozen Lagrange multipliers. Newton's method solves for those
using six sums per sector, so the company covariance matrix is never built.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions import constant
from yieldmill.learning.regressions import slope
from yieldmill.operators.series import latest_per_key
from yieldmill.settings import ACCEPTED_SECTORS
from yieldmill.storage.workspace import materialize

TARGET_YIELD_PCT = 4.0
SECTOR_LIMIT = 0.25

# Unknown sectors share one limit, which also bounds the number of sectors.
OTHER_SECTOR = "Other"

# Estimates shrink towards a beta of 1 and this monthly variance, with a weight of PRIOR_MONTHS.
PRIOR_VARIANCE = 0.01
PRIOR_MONTHS = 12

_STEP_SIZES = [1.0, 0.7, 0.4, 0.2, 0.1, 1e-2, 1e-3, 1e-5, 1e-7, 1e-9, 1e-11, 1e-13]
_MAX_ITERATIONS = 200
_WEIGHT_TOLERANCE = 1e-8
_ROUNDING_TOLERANCE = 1e-14


def build_income_portfolio(
    buy_signals: DataFrame,
    monthly_returns: DataFrame,
    target_yield_pct: float = TARGET_YIELD_PCT,
    sector_limit: float = SECTOR_LIMIT,
) -> DataFrame:
    """Estimate each buy-signal company's ``beta`` and ``own_variance``, and add optimal weights."""
    is_known = F.col("sector").isin(*ACCEPTED_SECTORS)
    sector = F.when(is_known, F.col("sector")).otherwise(OTHER_SECTOR)
    signals = buy_signals.select("ticker", sector.alias("sector"), "current_yield_pct")
    candidates = latest_per_key(signals, ["ticker"], ["current_yield_pct"])
    returns = materialize(candidates.join(monthly_returns, "ticker", "left"))

    # At most one row per accepted sector and calendar month.
    asset_ret = F.col("monthly_return")
    sector_ret = F.col("sector_return")
    by_month = returns.dropna().groupBy("sector", "month_start")
    factors = materialize(by_month.agg(F.avg(asset_ret).alias("sector_return")))

    def shrink_to_prior(estimate: Column, prior: float) -> Column:
        month_count = F.count(asset_ret)
        weighted_sum = (
            month_count * F.coalesce(estimate, F.lit(prior)) + PRIOR_MONTHS * prior
        )
        return weighted_sum / (month_count + PRIOR_MONTHS)

    residual_var = F.var_pop(asset_ret) - slope(asset_ret, sector_ret) * F.covar_pop(
        asset_ret, sector_ret
    )
    assets = materialize(
        returns.join(F.broadcast(factors), ["sector", "month_start"], "left")
        .groupBy(*candidates.columns)
        .agg(
            shrink_to_prior(slope(asset_ret, sector_ret), 1.0).alias("beta"),
            shrink_to_prior(residual_var, PRIOR_VARIANCE).alias("own_variance"),
        )
    )
    history = pd.DataFrame(factors.collect(), columns=factors.columns)
    covariance = history.pivot(
        index="month_start", columns="sector", values="sector_return"
    ).cov()
    return compute_min_variance_weights(
        assets, covariance, target_yield_pct, sector_limit
    )


def compute_min_variance_weights(
    assets: DataFrame,
    sector_covariance: pd.DataFrame,
    target_yield_pct: float,
    sector_limit: float,
) -> DataFrame:
    """Add the non-negative ``weight``, summing to 1, that minimises variance under the constraints.

    ``status`` is ``optimal``, or the reason the problem is infeasible and all weights are null:
    ``too_few_sectors`` or ``yield_out_of_reach``. ``highest_yield_pct`` is the maximum yield
    achievable under the sector limit.
    """
    best_yields = dict(
        sorted(assets.groupBy("sector").agg(F.max("current_yield_pct")).collect())
    )
    sectors = list(best_yields)
    allocations = np.clip(1 - sector_limit * np.arange(len(sectors)), 0, sector_limit)
    weight = F.lit(None)
    max_yield = float(allocations @ sorted(best_yields.values(), reverse=True))
    if allocations.sum() < 1 - _ROUNDING_TOLERANCE:
        status, max_yield = "too_few_sectors", None
    elif max_yield < target_yield_pct - _ROUNDING_TOLERANCE * abs(target_yield_pct):
        status = "yield_out_of_reach"
    else:
        covariance = sector_covariance.reindex(index=sectors, columns=sectors).astype(
            float
        )
        problem = _DualProblem(
            assets,
            sectors,
            covariance.fillna(0).to_numpy(),
            target_yield_pct,
            sector_limit,
        )
        status, weight = "optimal", problem.solve()
    return assets.withColumns(
        {
            "weight": weight.cast("double"),
            "status": F.lit(status),
            "highest_yield_pct": F.lit(max_yield).cast("double"),
        }
    )


class _DualProblem:
    """The dual problem: maximise ``gains @ m - m @ H(m) @ m / 2`` over the multipliers ``m``.

    The multipliers correspond, in order, to the budget, the yield, each sector limit and each
    factor. The Hessian H depends on ``m`` only through the set of companies with positive weight.
    """

    def __init__(
        self,
        assets: DataFrame,
        sectors: list[str],
        covariance: np.ndarray,
        target_yield_pct: float,
        sector_limit: float,
    ):
        n_sectors = len(sectors)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        self._assets = assets
        self._sector_no = (
            F.array_position(F.lit(sectors), F.col("sector")).cast("int") - 1
        )
        self._terms = [
            F.lit(1.0),
            F.col("current_yield_pct") - target_yield_pct,
            F.col("beta"),
        ]
        self._gains = np.r_[
            1.0, 0.0, np.full(n_sectors, -sector_limit), np.zeros(n_sectors)
        ]
        self._non_negative = np.r_[
            False, np.full(n_sectors + 1, True), np.full(n_sectors, False)
        ]
        self._factor_risk = np.diag(np.r_[np.zeros(n_sectors + 2), np.ones(n_sectors)])
        # Per sector, the linear map from the multipliers to the coefficients of the three terms.
        self._maps = np.zeros((n_sectors, 3, 2 + 2 * n_sectors))
        self._maps[:, 0, 0] = self._maps[:, 1, 1] = 1
        self._maps[:, 0, 2 : 2 + n_sectors] = -np.eye(n_sectors)
        self._maps[:, 2, 2 + n_sectors :] = -eigenvectors * np.sqrt(
            np.maximum(eigenvalues, 0)
        )

    def solve(self) -> Column:
        """Return a column expression for each asset's optimal weight."""
        initial_guess = np.zeros_like(self._gains)
        initial_guess[0] = PRIOR_VARIANCE
        trials = [initial_guess]
        for _ in range(_MAX_ITERATIONS):
            multipliers, hessian = self._best(trials)
            gradient = self._gains - hessian @ multipliers
            at_bound = self._non_negative & (multipliers <= 0) & (gradient < 0)
            rounding_error = _ROUNDING_TOLERANCE * np.abs(hessian) @ np.abs(multipliers)
            if np.all(
                at_bound | (np.abs(gradient) <= _WEIGHT_TOLERANCE + rounding_error)
            ):
                score = self._appeal(self._coefficients([multipliers])[0])
                return F.greatest(score, F.lit(0.0)) / F.col("own_variance")
            step = self._newton_step(multipliers, hessian, gradient)
            trials = [multipliers + step_size * step for step_size in _STEP_SIZES]
        raise ArithmeticError("The portfolio weights did not converge")

    def _best(self, trials: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the first trial within rounding error of the best objective, and its Hessian."""
        evaluated = list(zip(trials, self._curvatures(trials)))
        values = np.array([self._gains @ m - m @ h @ m / 2 for m, h in evaluated])
        m, h = map(np.abs, evaluated[values.argmax()])
        return evaluated[
            np.argmax(values >= values.max() - _ROUNDING_TOLERANCE * (m @ h @ m))
        ]

    def _coefficients(self, trials: Sequence[np.ndarray]) -> Column:
        return constant(
            [(self._maps @ m).tolist() for m in trials], "array<array<array<double>>>"
        )

    def _appeal(self, coefficients: Column) -> Column:
        sector_coefficients = coefficients[self._sector_no]
        return sum(sector_coefficients[i] * term for i, term in enumerate(self._terms))

    def _curvatures(self, trials: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the Hessian at each trial point in a single pass over the assets."""
        upper = np.triu_indices(3)
        products = [self._terms[a] * self._terms[b] for a, b in zip(*upper)]
        sums = [F.sum(product / F.col("own_variance")) for product in products]
        exploded = self._assets.select("*", F.posexplode(self._coefficients(trials)))
        holdings = exploded.where(self._appeal(F.col("col")) > 0).groupBy(
            "pos", self._sector_no
        )
        hessians = np.array([self._factor_risk] * len(trials))
        for trial, sector, *values in holdings.agg(*sums).collect():
            moments = np.zeros((3, 3))
            moments[upper] = moments.T[upper] = values
            hessians[trial] += self._maps[sector].T @ moments @ self._maps[sector]
        return hessians

    def _newton_step(
        self, multipliers: np.ndarray, hessian: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        """Compute the bound-constrained Newton step for a fixed H by the active-set method."""
        damped = hessian + 1e-13 * np.diag(hessian.diagonal() + hessian[0, 0] + 1)
        lower = np.where(self._non_negative, -multipliers, -np.inf)
        step, free = np.zeros_like(gradient), lower < 0
        for _ in range(len(gradient) ** 2):
            delta = np.zeros_like(step)
            delta[free] = np.linalg.solve(
                damped[np.ix_(free, free)], (gradient - damped @ step)[free]
            )
            ratios = np.divide(
                lower - step, delta, out=np.full_like(delta, np.inf), where=delta < 0
            )
            step += min(ratios.min(), 1) * delta
            if ratios.min() < 1:
                blocking_idx = ratios.argmin()
                step[blocking_idx], free[blocking_idx] = lower[blocking_idx], False
                continue
            active_gradient = np.where(free, 0, gradient - damped @ step)
            if active_gradient.max() <= _WEIGHT_TOLERANCE / 10:
                break
            free[active_gradient.argmax()] = True
        return step
