"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) that scores rows with one Spark column expression.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
Logistic regression with an L1 (lasso) penalty weights the rules and prunes most of them. The resulting model is
small enough to interpret and runs inside Spark's generated code.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

_MIN_LEAF_ROWS = 2
_BOOSTING_RATE = 0.3
_NEWTON_STEPS = 30
_COORDINATE_DESCENT_SWEEPS = 40


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds are an intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 3,
        penalty: float = 1e-3,
    ) -> "RuleEnsemble":
        """Fit the ensemble on labels in [0, 1]. If the labels are empty or constant, only the intercept is fitted."""
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        rules_by_mask = {}
        for rule in sorted(
            set(_generate_candidate_rules(features, labels, prior, n_trees, max_depth)),
            key=lambda r: (len(r), r),
        ):
            mask = _evaluate_rule(rule, features)
            # Deduplicate rules that produce the same split, keeping the shortest.
            rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
        if not (rules := list(rules_by_mask.values())):
            return cls(prior, {})
        design = np.column_stack(
            [
                np.ones(len(labels), bool),
                *[_evaluate_rule(rule, features) for rule in rules],
            ]
        )
        intercept, *weights = fit_lasso_logistic(
            design.astype(np.float32), labels, penalty
        ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self) -> Column:
        """Return an expression for the probability of label 1. Input columns must match the feature names."""
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            is_match = reduce(
                and_, [condition.holds(col(condition.feature)) for condition in rule]
            )
            log_odds += when(is_match, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss plus ``penalty`` times the L1 norm of the weights, excluding the first (the intercept).

    Each Newton step solves the penalised quadratic approximation by coordinate descent. A backtracking line search
    then halves the step until the objective decreases.
    """
    penalties = np.append(0.0, np.full(design.shape[1] - 1, penalty))

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        return (design @ weights.astype(design.dtype)).astype(float)

    def objective(weights: np.ndarray) -> float:
        log_odds = compute_log_odds(weights)
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(compute_log_odds(weights))
        curvature = np.maximum(probabilities * (1 - probabilities), 1e-5).astype(
            design.dtype
        )
        hessian = ((design.T * curvature) @ design).astype(float) / len(labels)
        gradient = (design.T @ (probabilities - labels).astype(design.dtype)).astype(
            float
        ) / len(labels)
        newton_weights = weights.copy()
        for j in list(range(len(weights))) * _COORDINATE_DESCENT_SWEEPS:
            rho = hessian[j, j] * newton_weights[j] - gradient[j]
            updated_weight = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            )
            if updated_weight != newton_weights[j]:
                gradient += hessian[j] * (updated_weight - newton_weights[j])
                newton_weights[j] = updated_weight
        trials = (
            newton_weights + (weights - newton_weights) * (1 - 0.5**halvings)
            for halvings in range(12)
        )
        loss_threshold = objective(weights) - 1e-8
        if (
            next_weights := next(
                (trial for trial in trials if objective(trial) < loss_threshold), None
            )
        ) is None:
            break
        weights = next_weights
    return weights


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield the node paths of gradient-boosted trees. Each tree subsamples rows and features to diversify the rules."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        residuals = labels - _sigmoid(log_odds)
        row_indices = rng.permutation(len(labels))[
            : int(min(0.75 * len(labels) + 1, 100 + 12 * len(labels) ** 0.5))
        ]
        feature_names = rng.permutation(sorted(features))[
            : len(features) // 2 + 1
        ].tolist()
        stack = [((), row_indices)]
        while stack:
            path, row_indices = stack.pop()
            if len(path) < max_depth and (
                split := _find_best_split(
                    features, feature_names, residuals, row_indices
                )
            ):
                for above in (False, True):
                    condition = split._replace(above=above)
                    stack.append(
                        (
                            (*path, condition),
                            row_indices[
                                condition.holds(features[split.feature][row_indices])
                            ],
                        )
                    )
                    yield *path, condition
            elif path:
                log_odds += (
                    _BOOSTING_RATE
                    * residuals[row_indices].mean()
                    * _evaluate_rule(path, features)
                )


def _find_best_split(
    features: dict[str, np.ndarray],
    feature_names: Sequence[str],
    residuals: np.ndarray,
    row_indices: np.ndarray,
) -> Condition | None:
    """Return the midpoint split that reduces the squared error most, or None if no valid split reduces it."""
    if len(row_indices) < 2 * _MIN_LEAF_ROWS:
        return None
    best_split, best_gain = None, 1e-9
    centred_residuals = residuals[row_indices] - residuals[row_indices].mean()
    n_left = np.arange(1, len(row_indices))
    for name in feature_names:
        order = np.argsort(features[name][row_indices], kind="stable")
        values = features[name][row_indices][order]
        is_valid_split = (values[:-1] < values[1:]) & (
            np.minimum(n_left, len(row_indices) - n_left) >= _MIN_LEAF_ROWS
        )
        gains = (
            is_valid_split
            * np.cumsum(centred_residuals[order])[:-1] ** 2
            / (n_left * (len(row_indices) - n_left))
        )
        if gains[index := gains.argmax()] > best_gain:
            best_split = Condition(
                name, False, float(values[index] + values[index + 1]) / 2
            )
            best_gain = gains[index]
    return best_split


def _evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(
        and_, [condition.holds(features[condition.feature]) for condition in rule]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
