"""Minimum covariance determinant (MCD) estimation for multiple populations at once, using DataFrame operations.

MCD computes the mean and covariance of the most concentrated subset of a population, which makes it robust
to outliers. As in FAST-MCD (Rousseeuw and Van Driessen, 1999), concentration steps (C-steps) refit on the rows
nearest to the current estimate until the determinant converges. There are two deterministic initialisations, the
empirical covariance and a median ball; the fit with the lower determinant is selected and reweighted.

Populations are never sorted or collected. Rows are pre-aggregated into narrow distance buckets (shells) before
the shuffle, and the boundary shell gets a fractional weight.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    get,
    lit,
    log1p,
    posexplode,
    rint,
    struct,
    when,
)

from lakeloom.llm.corpus import lookup_join, store

_SHELLS_PER_LOG_UNIT = 16
_MEDIAN_STEPS_PER_TOLERANCE = 8
_REWEIGHTED_SHARE = 0.975
_MIN_IMPROVEMENT = 0.01
# A near-constant feature has much heavier tails than a normal distribution with the same standard deviation.
_SPREADS_PER_TOLERANCE = 2
_FIT_KEY = ("population", "start")


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """MCD estimator for vectors with ``len(tolerances)`` features.

    Each feature's squared tolerance is added to its variance. This regularisation keeps the covariance invertible
    for near-constant features and sets the deviation that is acceptable in any population. ``support`` is
    the fraction of rows used for the estimate; up to the remaining fraction may be outliers.
    """

    tolerances: Sequence[float]
    support: float = 0.6
    max_steps: int = 30

    def narrowed_to(
        self, rows: DataFrame, least: Sequence[float]
    ) -> "MinimumCovarianceDeterminant":
        """Return a copy with tolerances tightened to the spread of the materialised rows, bounded below by ``least``.

        Uses pooled within-population standard deviations of the rows near the medians under the current tolerances.
        """
        joined = lookup_join(
            rows, store(self._median_balls(rows)), "population", row_id="vector"
        )
        variances = [
            f"sum(sum_{i}_{i} - sum_{i} * sum_{i} / n) / sum(n)" for i in self._axes
        ]
        moments = self._moments(self._inliers(joined), "population")
        stddevs = moments.selectExpr(
            *[f"round(sqrt(greatest({variance}, 0)), 4)" for variance in variances]
        ).first()
        tolerances = [
            min(max(_SPREADS_PER_TOLERANCE * stddev, low), high)
            for stddev, low, high in zip(stddevs, least, self.tolerances, strict=True)
        ]
        return replace(self, tolerances=tolerances)

    def fit(self, rows: DataFrame) -> DataFrame:
        """Fit ``centre`` and ``precision`` (upper triangle) per ``population`` from materialised ``vector`` rows."""
        initial_moments = self._moments(
            rows.withColumn("start", lit("plain")), *_FIT_KEY
        )
        estimates = store(
            self._estimate(initial_moments, 1.0).unionByName(self._median_balls(rows))
        )
        for _ in range(self.max_steps):
            estimates = store(self._concentrate(rows, estimates))
            if estimates.filter(col("gain") > _MIN_IMPROVEMENT).count() == 0:
                break
        min_by_log_det = F.min(struct("log_det", "start", "centre", "precision")).alias(
            "least"
        )
        best_estimates = (
            estimates.groupBy("population")
            .agg(min_by_log_det)
            .select("population", "least.*")
        )
        joined = lookup_join(rows, best_estimates, "population", row_id="vector")
        reweighted = self._estimate(
            self._moments(self._inliers(joined), *_FIT_KEY), _REWEIGHTED_SHARE
        )
        return store(reweighted.select("population", "centre", "precision"))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``vector`` using the row's ``centre`` and ``precision``."""
        terms = [
            f"{1 if i == j else 2} * precision[{index}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
            for index, (i, j) in enumerate(self._triangle)
        ]
        return expr(" + ".join(terms))

    @property
    def _axes(self) -> range:
        return range(len(self.tolerances))

    @property
    def _triangle(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(self._axes, 2))

    @property
    def _summands(self) -> dict[str, str]:
        products = {
            f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._triangle
        }
        return {
            "n": "1D",
            **{f"sum_{i}": f"vector[{i}]" for i in self._axes},
            **products,
        }

    def _inliers(self, rows: DataFrame) -> DataFrame:
        return rows.filter(
            self.squared_distance()
            <= chi_square_quantile(_REWEIGHTED_SHARE, len(self.tolerances))
        )

    def _moments(self, rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *[expr(f"sum({term}) AS {name}") for name, term in self._summands.items()]
        )

    def _concentrate(self, rows: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit each estimate on the nearest ``support`` fraction of its population."""
        joined = lookup_join(rows, estimates, "population", row_id="vector")
        shell_id = floor(_SHELLS_PER_LOG_UNIT * log1p(self.squared_distance())).alias(
            "shell"
        )
        shell_moments = self._moments(
            joined, *_FIT_KEY, col("log_det").alias("last_log_det"), shell_id
        )
        window = Window.partitionBy(*_FIT_KEY)
        remaining_support = self.support * F.sum("n").over(window) - (
            F.sum("n").over(window.orderBy("shell")) - col("n")
        )
        inner_shells = shell_moments.withColumn(
            "weight", F.least(remaining_support / col("n"), lit(1.0))
        ).filter("weight > 0")
        weighted_sums = [
            expr(f"sum(weight * {name}) AS {name}") for name in self._summands
        ]
        return self._estimate(
            inner_shells.groupBy(*_FIT_KEY, "last_log_det").agg(*weighted_sums),
            self.support,
        )

    def _estimate(self, moments: DataFrame, fraction: float) -> DataFrame:
        """Compute estimates from the moments of the innermost ``fraction``, bias-corrected for normal data."""
        n_features = len(self.tolerances)
        correction = (
            1.0
            if fraction == 1
            else fraction
            / chi_square_cdf(chi_square_quantile(fraction, n_features), n_features + 2)
        )
        ridge = {(i, j): self.tolerances[i] ** 2 * (i == j) for i, j in self._triangle}
        covariances = [
            f"{correction}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {ridge[i, j]}D AS {_cell_name(i, j)}"
            for i, j in self._triangle
        ]
        is_c_step = "last_log_det" in moments.columns
        centre = f"array({', '.join(f'sum_{i} / n' for i in self._axes)}) AS centre"
        last_log_det = "last_log_det" if is_c_step else "double('inf') AS last_log_det"
        matrix = moments.selectExpr(
            *_FIT_KEY, centre, last_log_det, "0D AS log_det", *covariances
        )
        # Sweep operator: sweeping all axes gives the negated inverse, and the product of the pivots is the determinant.
        for axis in self._axes:
            sweep_exprs = [
                f"{_sweep_expr(i, j, axis)} AS {_cell_name(i, j)}"
                for i, j in self._triangle
            ]
            log_det = f"log_det + ln({_cell_name(axis, axis)}) AS log_det"
            matrix = matrix.selectExpr(
                *_FIT_KEY, "centre", "last_log_det", log_det, *sweep_exprs
            )
        precision = f"array({', '.join(f'-{_cell_name(i, j)}' for i, j in self._triangle)}) AS precision"
        log_det = "log_det" if is_c_step else "double('inf') AS log_det"
        return matrix.selectExpr(
            *_FIT_KEY, "centre", precision, "last_log_det - log_det AS gain", log_det
        )

    def _median_balls(self, rows: DataFrame) -> DataFrame:
        """Build initial estimates from histogram-approximated medians, with the tolerances as standard deviations."""
        bin_widths = lit(
            [tolerance / _MEDIAN_STEPS_PER_TOLERANCE for tolerance in self.tolerances]
        )
        bin_width = get(bin_widths, "axis")
        values = rows.select("population", posexplode("vector").alias("axis", "value"))
        histogram = values.groupBy(
            "population",
            "axis",
            (rint(col("value") / bin_width) * bin_width).alias("value"),
        ).count()
        window = Window.partitionBy("population", "axis")
        is_upper_half = 2 * F.sum("count").over(window.orderBy("value")) >= F.sum(
            "count"
        ).over(window)
        upper_bins = histogram.withColumn("past_half", is_upper_half).filter(
            "past_half"
        )
        medians = [F.min(when(col("axis") == i, col("value"))) for i in self._axes]
        return upper_bins.groupBy("population").agg(
            lit("median").alias("start"),
            array(*medians).alias("centre"),
            lit([(i == j) / self.tolerances[i] ** 2 for i, j in self._triangle]).alias(
                "precision"
            ),
            lit(math.inf).alias("gain"),
            lit(math.inf).alias("log_det"),
        )


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF with ``dof`` degrees of freedom using the incomplete gamma power series."""
    shape, half_x = dof / 2, x / 2
    term_indices = range(int(x) + 100)
    return math.fsum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in term_indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _cell_name(i: int, j: int) -> str:
    return f"cell_{min(i, j)}_{max(i, j)}"


def _sweep_expr(i: int, j: int, axis: int) -> str:
    pivot = _cell_name(axis, axis)
    if i == j == axis:
        return f"-1 / {pivot}"
    if axis in (i, j):
        return f"{_cell_name(i, j)} / {pivot}"
    return (
        f"{_cell_name(i, j)} - {_cell_name(i, axis)} * {_cell_name(axis, j)} / {pivot}"
    )
