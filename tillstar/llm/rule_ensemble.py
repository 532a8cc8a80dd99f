"""A sparse ensemble of conjunctive rules (RuleFit; Friedman and Popescu, 2008) that compiles to a Spark expression."""

import math
import operator
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_BINS = 128
_LEARNING_RATE = 0.2
_LEAF_L2_PENALTY = 1.0
_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 200
_RULES_PER_STEP = 20


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(
        operator.and_,
        (condition.holds(features[condition.statistic]) for condition in rule),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native column expression over a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rule_lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        ]
        return "\n".join([f"{self.intercept:+.3f}", *rule_lines])

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        trees: int = 40,
        max_depth: int = 3,
        penalty: float = 0.001,
    ) -> "RuleEnsemble":
        """Train boosted trees, extract the path to each node as a rule, and fit the rule weights with lasso.

        If either class is missing, the model has no rules and its intercept is the smoothed log-odds of label 1.
        """
        num_positives = int(labels.sum())
        prior = math.log((num_positives + 1) / (len(labels) - num_positives + 1))
        if num_positives in (0, len(labels)):
            return cls(prior, {})
        # Deduplicate rules that match the same examples, keeping the shortest.
        rules_by_mask: dict[bytes, Rule] = {}
        for rule in sorted(
            set(_generate_boosted_rules(features, labels, prior, trees, max_depth)),
            key=lambda r: (len(r), r),
        ):
            rules_by_mask.setdefault(
                np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
            )
        rules = list(rules_by_mask.values())
        design_matrix = np.array(
            [
                np.ones(len(labels), bool),
                *(_evaluate_rule(rule, features) for rule in rules),
            ]
        )
        intercept, *weights = fit_lasso_logistic(
            design_matrix, labels, penalty
        ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield the decision paths of gradient-boosted trees, each trained on a random half of the features."""
    rng = np.random.default_rng(0)
    feature_names = list(features)
    binned = {
        name: np.searchsorted(
            np.unique(
                np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="lower")
            ),
            values,
        )
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(feature_names)[
            : (len(feature_names) + 1) // 2
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            node_residuals, node_hessians = residuals[rows], hessians[rows]
            split_features = sampled_features if len(path) < max_depth else []
            gain, split_bin, name = max(
                (
                    (
                        *_find_best_split(
                            binned[name][rows], node_residuals, node_hessians
                        ),
                        name,
                    )
                    for name in split_features
                ),
                default=(0, 0, ""),
            )
            if gain <= _TOLERANCE:
                log_odds[rows] += (
                    _LEARNING_RATE
                    * node_residuals.sum()
                    / (node_hessians.sum() + _LEAF_L2_PENALTY)
                )
                continue
            is_above, values = binned[name][rows] > split_bin, features[name][rows]
            threshold = float(values[~is_above].max() + values[is_above].min()) / 2
            for side in (False, True):
                nodes.append(
                    ((*path, Condition(name, side, threshold)), rows[is_above == side])
                )
                yield _simplify_rule(nodes[-1][0])


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best split's gain (loss reduction) and the last bin on its left side."""
    residual_sums = np.bincount(bins, residuals).cumsum()
    hessian_sums = np.bincount(bins, hessians).cumsum()
    scores = residual_sums**2 / (hessian_sums + _LEAF_L2_PENALTY) + (
        residual_sums[-1] - residual_sums
    ) ** 2 / (hessian_sums[-1] - hessian_sums + _LEAF_L2_PENALTY)
    return float(scores.max() - scores[-1]), int(scores.argmax())


def _simplify_rule(path: Sequence[Condition]) -> Rule:
    """Keep only the last condition for each feature and direction, since later bounds on a path are tighter."""
    return tuple(
        sorted(
            {
                (condition.statistic, condition.above): condition for condition in path
            }.values()
        )
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the logistic regression weights that minimise mean log loss plus ``penalty`` times their L1 norm.

    ``design_matrix`` has one row per weight; the first is the intercept, which is not penalised. Each proximal Newton
    step updates an active set: the intercept, the non-zero weights and those with the largest KKT violations.
    """
    penalties = np.append(0.0, np.full(len(design_matrix) - 1, penalty))
    weights, log_odds = np.zeros(len(design_matrix)), np.zeros(len(labels))

    def compute_loss(weights: np.ndarray, log_odds: np.ndarray) -> float:
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = _sigmoid(log_odds)
        gradient = np.einsum("ij,j->i", design_matrix, probabilities - labels) / len(
            labels
        )
        kkt_violations = np.where(
            weights,
            np.abs(gradient + penalties * np.sign(weights)),
            np.abs(gradient) - penalties,
        )
        if kkt_violations.max() < _TOLERANCE:
            return weights
        active_set = np.union1d(
            np.flatnonzero(weights),
            np.append(np.argsort(-kkt_violations)[:_RULES_PER_STEP], 0),
        )
        active_rows = design_matrix[active_set].astype(np.float64)
        hessian = (
            (active_rows * np.maximum(probabilities * (1 - probabilities), 1e-6))
            @ active_rows.T
            / len(labels)
        )
        step = np.zeros(len(design_matrix))
        step[active_set] = _coordinate_descent(
            hessian, gradient[active_set], weights[active_set], penalties[active_set]
        )
        log_odds_delta = step[active_set] @ active_rows
        current_loss = compute_loss(weights, log_odds)
        while compute_loss(weights + step, log_odds + log_odds_delta) > current_loss:
            step = step / 2
            log_odds_delta = log_odds_delta / 2
        weights, log_odds = weights + step, log_odds + log_odds_delta
    warnings.warn(
        f"the lasso did not converge in {_MAX_NEWTON_STEPS} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
    max_iterations: int = 100,
) -> np.ndarray:
    """Return a step from ``initial_weights`` towards the minimum of the L1-penalised quadratic loss approximation."""
    weights = initial_weights.tolist()
    current_gradient = gradient.copy()
    for _ in range(max_iterations):
        max_change = 0.0
        for index, (curvature, penalty) in enumerate(
            zip(hessian.diagonal().tolist(), penalties.tolist())
        ):
            target = weights[index] * curvature - current_gradient.item(index)
            delta = (
                math.copysign(max(abs(target) - penalty, 0), target)
                / max(curvature, 1e-12)
                - weights[index]
            )
            if delta:
                weights[index] += delta
                current_gradient += delta * hessian[index]
                max_change = max(max_change, abs(delta) * curvature)
        if max_change < _TOLERANCE / 100:
            break
    return np.array(weights) - initial_weights
