"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples and pruned on the other third. The examples that it
covers are then removed, and the next rule is learned from the rest (Fürnkranz and Widmer,
"Incremental Reduced Error Pruning").
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_
from typing import Any

import numpy as np
import pandas as pd

# Penalty for a false positive: it is permanent, whereas a later rule can still cover a false negative.
_MISS_COST = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Any] | pd.DataFrame) -> Any:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that can be evaluated on local examples or Spark columns."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping[str, Any] | pd.DataFrame) -> Any:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_rules(
    features: pd.DataFrame, labels: pd.Series, min_precision: float, max_conditions: int
) -> list[Rule]:
    """Learn rules that cover the positive examples. The examples must already be shuffled.

    Learning stops at the first rule whose precision on the holdout set is below 0.5, or whose
    Laplace-corrected precision on all remaining examples is below ``min_precision``.
    """
    rules = []
    while labels.any():
        is_holdout = labels.groupby(labels).cumcount() % 3 == 2
        conditions = _grow_rule(
            features[~is_holdout], labels[~is_holdout], max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, is_holdout)
        covered = rule.covers(features)
        if (
            _precision(labels[covered & is_holdout]) < 0.5
            or _precision(labels[covered]) < min_precision
        ):
            break
        rules.append(rule)
        features = features[~covered]
        labels = labels[~covered]
    return rules


def _precision(labels: pd.Series) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _grow_rule(
    features: pd.DataFrame, labels: pd.Series, max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    conditions = []
    while len(conditions) < max_conditions and not labels.all():
        splits = [
            _find_best_split(features[name], labels, above)
            for name in features
            for above in (True, False)
        ]
        gain, _, condition = max(
            filter(None, splits), key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = features[covered], labels[covered]
    return conditions


def _find_best_split(
    feature: pd.Series, labels: pd.Series, above: bool
) -> tuple[float, float, Condition] | None:
    """Return the FOIL gain, relative margin and condition of the best split, or None if there is no split."""
    order = np.argsort(
        -feature.to_numpy() if above else feature.to_numpy(), kind="stable"
    )
    values = feature.to_numpy()[order]
    true_positives = np.cumsum(labels.to_numpy()[order])
    split_indices = np.flatnonzero(
        (values[:-1] != values[1:]) & (true_positives[:-1] > 0)
    )
    if not len(split_indices):
        return None
    gains = true_positives[split_indices] * np.log2(
        true_positives[split_indices] / (split_indices + 1) / labels.mean()
    )
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / (
        abs(last_covered) + abs(first_uncovered)
    )
    return (
        gains.max(),
        margin,
        Condition(feature.name, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    conditions: list[Condition],
    features: pd.DataFrame,
    labels: pd.Series,
    is_holdout: pd.Series,
) -> Rule:
    """Keep the conditions with the best holdout score, breaking ties by overall score, then by fewest conditions."""

    def score_rule(rule: Rule) -> tuple[int, int]:
        scores = rule.covers(features) * np.where(labels, 1, -_MISS_COST)
        return scores[is_holdout].sum(), scores.sum()

    sizes = range(1, len(conditions) + 1)
    return max(
        (Rule(subset) for size in sizes for subset in combinations(conditions, size)),
        key=score_rule,
    )
