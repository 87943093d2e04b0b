"""Decision lists learned by sequential covering and applied as a single Spark CASE WHEN expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction. The first matching rule flags the row; unmatched rows pass."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return a column with the text of the first matching rule, or null if none matches."""
        case_expr = None
        for rule in self.rules:
            when = F.when if case_expr is None else case_expr.when
            case_expr = when(
                _rule_coverage_mask(rule, features), " and ".join(map(str, rule))
            )
        return lit(None).cast("string") if case_expr is None else case_expr


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    *,
    max_conditions: int = 4,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules that predict the positive labels. Rows must be in random order.

    Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the other
    third. Learning stops at the first rule that fails the validation, support or precision check.
    """
    rules, uncovered = [], np.ones(len(labels), bool)
    while (labels & uncovered).any():
        prune_mask = np.zeros(len(labels), bool)
        for label in (True, False):
            prune_mask[np.flatnonzero(uncovered & (labels == label))[2::3]] = True
        unpruned_rule = _grow_rule(
            features, labels, uncovered & ~prune_mask, max_conditions
        )
        if not unpruned_rule:
            break
        # Break ties in favour of the shortest rule.
        prefixes = [
            unpruned_rule[:length] for length in range(1, len(unpruned_rule) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda prefix: _score_rule(
                labels[prune_mask & _rule_coverage_mask(prefix, features)]
            ),
        )
        covered = uncovered & _rule_coverage_mask(rule, features)
        # A single threshold cannot overfit a few mislabelled rows; validate longer rules on the pruning set.
        is_validated = len(rule) == 1 or _score_rule(labels[covered & prune_mask]) > 0
        if (
            not is_validated
            or labels[covered].sum() < 2
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _rule_coverage_mask(rule: Sequence[Condition], features: Mapping):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _score_rule(labels: np.ndarray) -> float:
    """Return true minus false positives as a fraction of covered rows, smoothed towards 0 for small samples."""
    return (2 * int(labels.sum()) - len(labels)) / (len(labels) + 2)


def _grow_rule(
    features: Features, labels: np.ndarray, row_mask: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition, up to ``max_conditions``, until the rule covers only positives."""
    rule = []
    while len(rule) < max_conditions and 0 < labels[row_mask].sum() < row_mask.sum():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[row_mask], labels[row_mask])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        row_mask = row_mask & condition.holds(features)
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the FOIL gain, normalized margin and condition of a feature's best split in each direction."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return []
    best_splits = []
    counts_below = (cum_positives[split_indices], split_indices + 1)
    for above, (n_positives, n_rows) in (
        (False, counts_below),
        (True, (cum_positives[-1] - counts_below[0], len(values) - counts_below[1])),
    ):
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        low, high = values[split_indices[gains.argmax()] :][:2]
        condition = Condition(name, above, float(low + high) / 2)
        best_splits.append(
            (
                round(float(gains.max()), 9),
                float((high - low) / values.std()),
                condition,
            )
        )
    return best_splits
