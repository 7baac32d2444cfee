"""Null-safe predicates. They never evaluate to null, so negating one in a filter cannot silently drop rows."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, isnotnull, isnull, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def _tree_reduce(
    combine: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Combine conditions as a balanced tree, because a chain of thousands would overflow the planner's stack."""
    while len(conditions) > 1:
        conditions = [reduce(combine, pair) for pair in batched(conditions, 2)]
    return conditions[0]


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return reduce(operator.add, (isnull(name).cast("int") for name in columns))


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all ``columns`` are non-null."""
    return all_of(isnotnull(name) for name in columns)


def is_partially_null(columns: Sequence[str]) -> Column:
    """Check whether some, but not all, of the ``columns`` are null."""
    return ~null_count(columns).isin(0, len(columns))


def is_one_of(value: Column, allowed: Sequence[str | int]) -> Column:
    """Check whether ``value`` is in ``allowed``. Null evaluates to false."""
    return value.isNotNull() & value.isin(*allowed)


def contains(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``. Null evaluates to false."""
    return text.isNotNull() & text.contains(substring)


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike with ``$``, a trailing newline is not ignored."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check for null-safe inequality. Two nulls are equal, and null differs from any non-null value."""
    return ~left.eqNullSafe(right)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Use empty strings as placeholders: array_compact would remove nulls, but does not support whole-stage codegen.
    names_or_empty = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names_or_empty).cast("array<string>"), "")
