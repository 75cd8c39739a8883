"""Interpretable quality rules, learned from labelled text statistics as a decision list.

Training uses sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995): grow a
conjunction of thresholds on two thirds of the examples, prune it on the remaining third, remove the covered
examples, and repeat. The list is applied as a single `CASE WHEN` expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.examples import labelled_texts
from logweir.llm.text_stats import RATIOS, add_text_stats

FEATURES = ("n_words", *RATIOS)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all `conditions`.

    `n_bad` and `n_good` count the training examples it covers, excluding those covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    n_bad: int
    n_good: int

    def column(self) -> Column:
        return reduce(
            and_,
            (
                condition.holds(F.col(condition.feature))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        """Format the rule as a SQL predicate."""
        return " AND ".join(map(str, self.conditions))


def fails_base_check() -> Column:
    """Return a predicate for texts that are too short or too repetitive to evaluate with learned rules."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace the text statistics and the `base_failed`, `kept` and `rejected_by` columns.

    `rejected_by` is `base`, the first matching rule, or null. A null or empty text fails the base check.
    No rows are dropped and no shuffle is required.
    """
    rejected_by = F.when(fails_base_check(), "base")
    for rule in rules:
        rejected_by = rejected_by.when(rule.column(), str(rule))
    result_columns = {
        "base_failed": fails_base_check(),
        "kept": rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return add_text_stats(documents).withColumns(result_columns)


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
) -> list[Rule]:
    """Learn rules that reject documents whose `label` is 0, using at most `max_examples` labelled ids.

    Examples that fail the base check never reach the rules, so they are excluded, as are null labels. Examples are
    deduplicated by `doc_id`. With no bad examples, no rules are learned and only the base check applies.
    """
    stats_df = add_text_stats(
        labelled_texts(documents, labels, label, max_examples)
    ).filter(~fails_base_check())
    examples = stats_df.groupBy("doc_id").agg(
        F.min(F.struct("label", *FEATURES)).alias("example")
    )
    table = examples.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    return learn_rules(
        {name: table[name].to_numpy() for name in FEATURES},
        ~table["label"].to_numpy().astype(bool),
    )


def learn_rules(
    statistics: Statistics,
    is_bad: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.8,
    max_failures: int = 3,
) -> list[Rule]:
    """Learn rules that cover the bad examples, stopping early after `max_failures` consecutive failed attempts.

    A rule must cover at least `min_support` bad examples and reach `min_precision` both on all remaining
    examples and on the held-out pruning set.
    """
    rng = np.random.default_rng(0)
    remaining = np.arange(len(is_bad))
    rules, failures = [], 0
    while failures < max_failures and is_bad[remaining].any():
        shuffled = rng.permutation(remaining)
        by_class = shuffled[np.argsort(~is_bad[shuffled], kind="stable")]
        grow_rows = np.delete(by_class, np.s_[1::3])
        prune_rows = by_class[1::3]
        conditions = _prune_rule(
            _grow_rule(statistics, is_bad, grow_rows), statistics, is_bad, prune_rows
        )
        covered, covered_holdout = _filter_covered_rows(
            conditions, statistics, remaining
        ), _filter_covered_rows(conditions, statistics, prune_rows)
        is_precise = all(
            len(rows) and is_bad[rows].mean() >= min_precision
            for rows in (covered, covered_holdout)
        )
        if conditions and is_precise and is_bad[covered].sum() >= min_support:
            rules.append(
                Rule(
                    _drop_redundant_conditions(conditions),
                    int(is_bad[covered].sum()),
                    int((~is_bad[covered]).sum()),
                )
            )
            remaining = np.setdiff1d(remaining, covered)
            failures = 0
        else:
            failures += 1
    return rules


def _filter_covered_rows(
    conditions: Sequence[Condition], statistics: Statistics, rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.holds(statistics[condition.feature][rows])]
    return rows


def _grow_rule(
    statistics: Statistics, is_bad: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by gain, then margin, until no good example is covered or no split has positive gain."""
    conditions: list[Condition] = []
    while is_bad[rows].any() and not is_bad[rows].all():
        splits = (
            split
            for name, values in statistics.items()
            for split in _find_best_splits(name, values[rows], is_bad[rows])
        )
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        rows = _filter_covered_rows([condition], statistics, rows)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield the FOIL gain, relative margin and condition of the best split in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    n_bad_below = np.bincount(inverse, is_bad).cumsum()[:-1]
    n_below = np.bincount(inverse).cumsum()[:-1]
    for above, n_bad, n_covered in (
        (True, is_bad.sum() - n_bad_below, len(values) - n_below),
        (False, n_bad_below, n_below),
    ):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        low, high = unique_values[gains.argmax() :][:2].tolist()
        margin = (high - low) / (abs(high) + abs(low))
        yield round(gains.max(), 9), margin, Condition(
            feature, above, _round_between(low, high)
        )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 16))
    quarter = (high - low) / 4
    return next(
        (value for value in rounded if low + quarter <= value < high - quarter), low
    )


def _prune_rule(
    conditions: list[Condition],
    statistics: Statistics,
    is_bad: np.ndarray,
    rows: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of `conditions` that maximizes covered bad examples minus covered good examples."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    return max(
        prefixes,
        key=lambda prefix: (
            2 * is_bad[_filter_covered_rows(prefix, statistics, rows)] - 1
        ).sum(),
        default=[],
    )


def _drop_redundant_conditions(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Keep only the last, and therefore strictest, condition for each feature and direction."""
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in conditions
        }.values()
    )
