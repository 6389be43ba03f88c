"""Mapping of free text to canonical labels: regions, tags, pricing types, cost allocation and booleans.

Most labels are resolved in two steps: a ``*_key`` function normalizes the raw value to a lookup key,
and a second function maps that key to a label. Site-specific lookup tables use the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, upper, when

from meterwash.functions import vocabulary as words
from meterwash.functions.text import (
    AliasMap,
    map_by_substring,
    map_by_alias,
    holds,
    present,
    replace_chars,
)


def upper_key(cell: Column, placeholders: Sequence[str] = ()) -> Column:
    """Trim and uppercase a value, returning null if it is missing."""
    return upper(present(cell, placeholders))


def joined_key(cell: Column) -> Column:
    """Uppercase a value and remove hyphens and underscores, so ``on-demand`` becomes ``ONDEMAND``."""
    return replace_chars(upper(cell), "-_", "")


def region_key(cell: Column) -> Column:
    """Trim and uppercase a region, collapsing consecutive whitespace into a single space."""
    return regexp_replace(
        upper_key(cell, words.PLACEHOLDERS["region"]), r"(?U)\s+", " "
    )


def region(key: Column, aliases: AliasMap = words.REGION_ALIASES) -> Column:
    """Map a known alias to its region slug. Other keys are lowercased, which preserves existing slugs."""
    return map_by_alias(key, aliases, default=lower(key))


def free_tier(key: Column, hints: AliasMap = words.FREE_TIER_KEYWORDS) -> Column:
    """Classify a key as ``CREDIT``, ``FREE_TIER`` or, for paid records, ``NONE``."""
    return map_by_substring(key, hints, default=words.PAID)


def pricing_type(key: Column, hints: AliasMap = words.PRICING_KEYWORDS) -> Column:
    """Classify a key as ``ON_DEMAND``, ``RESERVED``, ``SPOT`` or ``UNKNOWN``. Keywords also match inside words."""
    return map_by_substring(key, hints, default=words.UNKNOWN)


def owner_tag(cell: Column) -> Column:
    """Normalize ``TeamAnvil`` and ``grp_anvil`` to ``team-anvil``, and missing values to ``UNTAGGED``."""
    text = lower(present(cell, words.PLACEHOLDERS["tag_owner"]))
    prefixed = regexp_replace(text, r"\A(?:team|grp|group)", "team-")
    return coalesce(regexp_replace(prefixed, r"(?U)[-_\s]+", "-"), lit(words.UNTAGGED))


def environment_tag(
    key: Column, spellings: AliasMap = words.ENVIRONMENT_ALIASES
) -> Column:
    """Map a key to its canonical environment; ``UNTAGGED`` if null and ``UNKNOWN`` if unrecognized."""
    return map_by_alias(
        key,
        spellings,
        default=when(key.isNull(), words.UNTAGGED).otherwise(words.UNKNOWN),
    )


def department_key(cell: Column) -> Column:
    """Trim and uppercase a department, replacing spaces and hyphens with underscores."""
    return replace_chars(upper_key(cell), " -", "_")


def project_key(cell: Column) -> Column:
    """Trim and uppercase a project, replacing spaces and underscores with hyphens."""
    return replace_chars(upper_key(cell), " _", "-")


def allocation(key: Column, spellings: AliasMap) -> Column:
    """Map ``key`` to its canonical department or project, defaulting to ``UNALLOCATED``."""
    return map_by_alias(key, spellings, default=words.UNALLOCATED)


def is_allocated(department: Column, project: Column) -> Column:
    """Return whether a cost is allocated to both a department and a project."""
    return (department != words.UNALLOCATED) & (project != words.UNALLOCATED)


def is_yes(cell: Column, yes_words: Sequence[str] = words.TRUTHY_VALUES) -> Column:
    """Return true for truthy strings and false for everything else, including null."""
    return holds(upper_key(cell).isin(*yes_words))
