"""Normalization of account, ticket, incident, resource, product and price list IDs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, upper, when

from meterwash.functions.text import (
    map_by_alias,
    matches_fully,
    present,
    replace_chars,
    whole,
)
from meterwash.functions.vocabulary import (
    PLACEHOLDERS,
    PRODUCTS,
    RESOURCE_KINDS,
    UNKNOWN,
)

INVALID_PREFIX = "INVALID-"


def account_id(cell: Column) -> Column:
    """Normalize ``acct042``, ``acct_042`` and ``Acct 042`` to ``ACCT-042``, preserving leading zeros."""
    text = upper(present(cell, PLACEHOLDERS["account"]))
    return regexp_replace(text, r"(?U)(ACCT)(?=\d)|[\s_]", "$1-")


def ticket_id(cell: Column) -> Column:
    """Normalize ``tkt-1204`` and ``ticket1204`` to ``T-1204``. Other formats are only trimmed and uppercased."""
    text = upper(present(cell, PLACEHOLDERS["ticket_id"]))
    return regexp_replace(text, whole(r"(?:TICKET|TKT)-?(\d+)"), "T-$1")


def incident_id(cell: Column) -> Column:
    """Normalize ``Incident-5310``, ``INCI_5310`` and ``inc5310`` to ``INC-5310``."""
    text = upper(present(cell, PLACEHOLDERS["incident_id"]))
    return regexp_replace(text, whole(r"(?:(?:INCIDENT|INCI)[-_]?|INC)(\d+)"), "INC-$1")


def price_version(cell: Column) -> Column:
    """Normalize ``1`` and ``v1.0`` to ``V1``, ``2025q1`` to ``2025-Q1``, and missing values to ``UNKNOWN``."""
    text = upper(present(cell, PLACEHOLDERS["price_version"]))
    version = regexp_replace(text, whole(r"V?(\d+)(?:\.0)?"), "V$1")
    return coalesce(
        regexp_replace(version, whole(r"(\d{4})(Q\d)"), "$1-$2"), lit(UNKNOWN)
    )


def normalize_code(text: Column) -> Column:
    """Normalize a code for comparison by uppercasing it and replacing underscores and dots with hyphens."""
    return replace_chars(upper(text), "_.", "-")


def sku_key(cell: Column) -> Column:
    """Return the lookup key for a SKU, or null if it is blank."""
    return normalize_code(present(cell, PLACEHOLDERS["sku"]))


def sku(key: Column, products: Sequence[str] = PRODUCTS) -> Column:
    """Restore the hyphens in a known product's SKU. Other keys pass through unchanged."""
    return map_by_alias(
        key, {name: [name.replace("-", "")] for name in products}, default=key
    )


def resource_key(cell: Column) -> Column:
    """Normalize a resource ID for validation, returning null if it is missing."""
    return normalize_code(present(cell, PLACEHOLDERS["resource_id"]))


def resource_id(key: Column, kinds: Sequence[str] = RESOURCE_KINDS) -> Column:
    """Return the key if it matches ``RES-<kind>-<letters or digits>``, otherwise prefix it with ``INVALID-``."""
    is_well_formed = matches_fully(key, rf"RES-(?:{'|'.join(kinds)})-[\p{{L}}\p{{N}}]+")
    return when(is_well_formed, key).otherwise(concat(lit(INVALID_PREFIX), key))


def resource_id_valid(clean_id: Column, null_is_valid: bool = True) -> Column:
    """Return false for IDs that :func:`resource_id` flagged as malformed."""
    return coalesce(~clean_id.startswith(INVALID_PREFIX), lit(null_is_valid))
