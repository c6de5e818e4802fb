"""Decision lists learned by sequential covering, based on RIPPER (Cohen, 1995).

Each rule is grown on two thirds of the examples, by adding the threshold condition with the highest
FOIL gain, and pruned on the remaining third. The examples it covers are removed, and learning
continues until a rule falls short on precision or support. Each rule is then relearned on the
examples that no other rule covers, which corrects greedily chosen thresholds. Rules predict the
minority classes; the majority class is the default.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Outcome = bool | int | str

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Condition:
    """A comparison of one feature with a threshold."""

    measure: str
    comparison: str
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        """Evaluate the condition on Spark columns or a pandas DataFrame of training examples."""
        return _COMPARISONS[self.comparison](features[self.measure], self.threshold)

    def __str__(self) -> str:
        return f"{self.measure} {self.comparison} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the outcome it predicts."""

    conditions: tuple[Condition, ...]
    outcome: Outcome

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        """Evaluate the rule on Spark columns or a pandas DataFrame of training examples."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match wins. ``str()`` gives the equivalent Spark SQL."""

    rules: tuple[Rule, ...]
    default: Outcome

    def outcome(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted outcome as a single CASE WHEN expression."""
        return self._first(
            features, [rule.outcome for rule in self.rules], self.default
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null where the default applies."""
        return self._first(features, list(map(str, self.rules)), None).cast("string")

    def _first(
        self, features: Mapping[str, Column], values: list, default: object
    ) -> Column:
        case_expr = when(lit(False), None)
        for rule, value in zip(self.rules, values):
            case_expr = case_expr.when(rule.holds(features), value)
        return case_expr.otherwise(default)

    def __str__(self) -> str:
        branches = "".join(
            f"  WHEN {rule} THEN {rule.outcome!r}\n" for rule in self.rules
        )
        return (
            f"CASE\n{branches}  ELSE {self.default!r}\nEND"
            if branches
            else repr(self.default)
        )


def learn_decision_list(
    examples: pd.DataFrame,
    outcomes: Sequence[Outcome],
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn a decision list from non-empty ``examples`` with one numeric column per feature.

    A rule is accepted if it correctly classifies at least ``min_support`` examples, and reaches
    ``min_precision`` on the examples it covers, both overall and on the holdout set.
    """
    outcomes = np.asarray(outcomes)
    classes, counts = np.unique(outcomes, return_counts=True)
    *minority_classes, default = classes[np.argsort(counts, kind="stable")].tolist()

    def learn_rule(outcome: Outcome, other_rules: Sequence[Rule]) -> Rule | None:
        """Learn a rule on the examples that the other rules do not cover; None if it is rejected."""
        uncovered = ~_compute_coverage_mask(other_rules, examples)
        remaining = examples[uncovered]
        is_positive = outcomes[uncovered] == outcome
        is_holdout = (
            np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % 3
            == 0
        )
        conditions = _grow_rule(
            remaining[~is_holdout], is_positive[~is_holdout], max_conditions
        )
        if not conditions:
            return None
        rule = _prune_rule(
            Rule(conditions, outcome), remaining[is_holdout], is_positive[is_holdout]
        )
        covered = _compute_coverage_mask([rule], remaining)
        correct_masks = (is_positive[covered], is_positive[covered & is_holdout])
        meets_precision = all(
            is_correct.sum() >= min_precision * len(is_correct)
            for is_correct in correct_masks
        )
        return (
            rule if meets_precision and correct_masks[0].sum() >= min_support else None
        )

    def compute_cost(rules: Sequence[Rule]) -> int:
        """Count errors plus conditions, so a condition is only worth keeping if it reduces errors."""
        predictions = np.full(len(outcomes), default, outcomes.dtype)
        for rule in reversed(rules):
            predictions[_compute_coverage_mask([rule], examples)] = rule.outcome
        return np.sum(predictions != outcomes) + sum(
            len(rule.conditions) for rule in rules
        )

    rules = []
    for outcome in minority_classes:
        while len(rules) < max_rules and (rule := learn_rule(outcome, rules)):
            rules.append(rule)
    for rule in list(rules):
        before = rules[: rules.index(rule)]
        after = rules[rules.index(rule) + 1 :]
        replacement = learn_rule(rule.outcome, before + after) or rule
        rules = min(
            [before + after, [*before, replacement, *after], rules], key=compute_cost
        )
    return DecisionList(tuple(rules), default)


def _compute_coverage_mask(rules: Sequence[Rule], examples: pd.DataFrame) -> np.ndarray:
    all_false = np.zeros(len(examples), bool)
    return np.any([all_false, *(rule.holds(examples) for rule in rules)], axis=0)


def _grow_rule(
    examples: pd.DataFrame, is_positive: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    conditions = []
    while len(conditions) < max_conditions and 0 < is_positive.sum() < len(is_positive):
        candidates = (
            _find_best_condition(
                feature, comparison, examples[feature].to_numpy(), is_positive
            )
            for feature in examples.columns
            for comparison in _COMPARISONS
        )
        best = max(filter(None, candidates), key=operator.itemgetter(0), default=None)
        if best is None:
            break
        conditions.append(best[1])
        covered = best[1].holds(examples).to_numpy()
        examples, is_positive = examples[covered], is_positive[covered]
    return tuple(conditions)


def _find_best_condition(
    feature: str, comparison: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return ``(score, condition)`` for the best threshold, or None if none has a positive gain.

    The score is the FOIL gain, with the normalized gap around the threshold as a tie-breaker.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    true_positives, n_covered = (
        np.cumsum(np.bincount(value_indices, weights))[:-1]
        for weights in (is_positive, None)
    )
    if comparison == ">":
        true_positives = is_positive.sum() - true_positives
        n_covered = len(is_positive) - n_covered
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / is_positive.mean()
    )
    if gains.max(initial=0) <= 0:
        return None
    low, high = unique_values[gains.argmax() :][:2]
    score = (gains.max(), (high - low) / values.std())
    return score, Condition(feature, comparison, _pick_round_threshold(low, high))


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        threshold
        for threshold in candidates
        if abs(threshold - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, examples: pd.DataFrame, is_positive: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule that scores best on the holdout set.

    The rule is returned unchanged if the holdout set has no positive examples.
    """

    def score_rule(candidate: Rule) -> float:
        is_correct = is_positive[candidate.holds(examples).to_numpy()]
        return (2 * is_correct.sum() - len(is_correct)) / (len(is_correct) + 2)

    lengths = range(1, len(rule.conditions) + 1)
    prefixes = [Rule(rule.conditions[:length], rule.outcome) for length in lengths]
    return max(prefixes, key=score_rule) if is_positive.any() else rule
