"""Declarative business rules for flags, labels, buckets and keywords. Null conditions never match."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class KeywordRule(NamedTuple):
    """Assigns ``label`` to text containing at least one of ``any_of`` and all of ``all_of``."""

    label: str
    any_of: Sequence[str]
    all_of: Sequence[str] = ()


def all_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def first_match(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching branch."""
    if not branches:
        return F.lit(default)
    case_expr = F.when(*branches[0])
    for condition, value in branches[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def recode(
    value: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in a small mapping."""
    value = F.col(value) if isinstance(value, str) else value
    return first_match(
        [(value == old, F.lit(new)) for old, new in mapping.items()], default
    )


def matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules, so that overlapping rules share one scan."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in rules.items()))
    )


def bucketize(
    value: Column, lower_bounds: Mapping[str, float], null_label: str
) -> Column:
    """Return a value's bucket label using inclusive lower bounds; null if below all bounds."""
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    buckets = [(value >= lower_bounds[label], label) for label in labels_desc]
    return first_match([(value.isNull(), null_label), *buckets])


def keyword_classify(
    text: Column | str, rules: Sequence[KeywordRule], default: str
) -> Column:
    """Return the label of the first matching rule. Keywords are literal and case-insensitive."""
    upper = F.upper(text)

    def matches_rule(rule: KeywordRule) -> Column:
        contains_any = any_true(
            upper.contains(keyword.upper()) for keyword in rule.any_of
        )
        return all_true(
            [
                contains_any,
                *(upper.contains(keyword.upper()) for keyword in rule.all_of),
            ]
        )

    return first_match([(matches_rule(rule), rule.label) for rule in rules], default)
