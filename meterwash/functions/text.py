"""String and boolean expression helpers shared by the cleaning rules."""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    try_element_at,
    when,
)

AliasMap = Mapping[str | int, Sequence[str]]


def present(
    cell: Column, placeholders: Sequence[str] = (), label: str | None = None
) -> Column:
    """Trim Unicode whitespace, returning ``label`` if the result is null, empty or a placeholder.

    Spark's built-in ``trim`` does not remove tabs or non-breaking spaces. Most values need no trimming,
    so the first branch is a fast path that returns them without copying.
    """
    missing_pattern = "|".join(["", *map(re.escape, placeholders)])
    is_clean = cell.rlike(rf"(?sU)\A(?!\s|(?:{missing_pattern})\z).*+(?<!\s)")
    has_value = cell.rlike(rf"(?U)\A\s*+(?!(?:{missing_pattern})\s*+\z)")
    return (
        when(is_clean, cell)
        .when(has_value, regexp_extract(cell, r"(?sU)\S(?:.*\S)?", 0))
        .otherwise(label)
    )


def replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters`` with ``replacement``. Operates on bytes, so is much faster than ``translate``."""
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def whole(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, with Unicode character classes enabled."""
    return rf"(?U)\A(?:{pattern})\z"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``; false for null."""
    return holds(text.rlike(whole(pattern)))


def holds(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def map_by_alias(
    key: Column, aliases: AliasMap, default: Column | str | int | None
) -> Column:
    """Return the canonical value that has ``key`` as an alias, or ``default`` if there is none."""
    entries = [
        lit(item)
        for value, variants in aliases.items()
        for alias in variants
        for item in (alias, value)
    ]
    return coalesce(try_element_at(create_map(*entries), key), lit(default))


def map_by_substring(text: Column, keywords: AliasMap, default: Column | str) -> Column:
    """Return the first canonical value with a keyword contained in ``text``, or ``default`` if there is none."""
    cases = {
        value: any_of([text.contains(term) for term in terms])
        for value, terms in keywords.items()
    }
    return first_matching_case(cases, default)


def first_matching_case(
    cases: Mapping[str | int, Column], default: Column | str | int | None
) -> Column:
    """Return the first key in ``cases`` whose condition is true, or ``default`` if there is none."""
    case_expr = None
    for value, condition in cases.items():
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Return whether all of the given columns are non-null."""
    return all_of([isnotnull(col_name) for col_name in col_names])
