"""Parsing, conversion and aggregation of usage (in seconds) and monetary amounts (as exact decimals)."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, instr, lit, lower, regexp_replace, when

from meterwash.functions import vocabulary as words
from meterwash.functions.numbers import DECIMAL_PATTERN
from meterwash.functions.text import (
    AliasMap,
    map_by_substring,
    map_by_alias,
    holds,
    present,
    replace_chars,
    whole,
)
from meterwash.schema import MONEY_TYPE, MONEY_TOTAL_TYPE, RATE_TYPE

# Characters to strip from an amount: currency symbols, currency codes and whitespace.
COST_NOISE_PATTERN = r"(?U)[₹$€£¥A-Za-z\s]"


def usage_text(cell: Column) -> Column:
    """Strip thousands separators and surrounding whitespace from a usage value."""
    return present(replace_chars(cell, ",", ""))


def unit_key(cell: Column) -> Column:
    """Trim and lowercase a unit, returning null if it is blank."""
    return lower(present(cell))


def unit_seconds(
    key: Column,
    units: AliasMap = words.UNIT_ALIASES_BY_SECONDS,
    default: int | None = 1,
) -> Column:
    """Return the number of seconds per unit, or ``default`` for unknown and missing units."""
    return map_by_alias(key, units, default)


def is_idle(usage_seconds: Column, below: int = words.IDLE_THRESHOLD_SECONDS) -> Column:
    """Return whether usage is less than ``below`` seconds. Null usage is not considered idle."""
    return holds(usage_seconds < below)


def cost_digits(cell: Column, decoration: str = COST_NOISE_PATTERN) -> Column:
    """Remove all currency symbols, letters and whitespace from an amount."""
    return regexp_replace(cell, decoration, "")


def cost_number(
    digits: Column, lone_comma: Literal["decimal", "grouping"] = "decimal"
) -> Column:
    """Normalize a US or European number to use a decimal point and no thousands separators.

    If both a comma and a point occur, the first is the thousands separator. A comma alone is ambiguous
    and defaults to the decimal separator, so ``1,200`` parses as 1.2 unless ``lone_comma`` is ``"grouping"``.
    """
    comma_pos = instr(digits, ",")
    point_pos = instr(digits, ".")
    is_us_format = (
        point_pos > comma_pos
        if lone_comma == "decimal"
        else ~point_pos.between(1, comma_pos)
    )
    normalized_eu = replace_chars(replace_chars(digits, ".", ""), ",", ".")
    return (
        when(comma_pos == 0, digits)
        .when(is_us_format, replace_chars(digits, ",", ""))
        .otherwise(normalized_eu)
    )


def cost(number: Column) -> Column:
    """Parse an amount, rounding half away from zero to two decimal places; null if malformed or on overflow."""
    return when(number.rlike(whole(DECIMAL_PATTERN)), number.try_cast(MONEY_TYPE))


def currency(key: Column, hints: AliasMap = words.CURRENCY_KEYWORDS) -> Column:
    """Map a currency name or symbol to its code. Null becomes ``UNKNOWN``, and unmatched keys pass through."""
    return map_by_substring(key, hints, default=coalesce(key, lit(words.UNKNOWN)))


def fx_rate(plain: Column) -> Column:
    """Parse a rate in rupees per currency unit to four decimal places. Zero and negative rates are accepted."""
    return plain.try_cast(RATE_TYPE)


def apply_rate(amount: Column, rate: Column) -> Column:
    """Multiply an amount by a rate, rounding half away from zero to two decimal places; null on overflow."""
    return (amount * rate).try_cast(MONEY_TYPE)


def cost_in_rupees(
    amount: Column,
    code: Column,
    rate: Column,
    converted: Sequence[str] = words.CONVERTED_CURRENCIES,
    on_missing_rate: Literal["null", "keep"] = "null",
) -> Column:
    """Convert a cost to rupees using the record's exchange rate.

    Only currencies listed in ``converted`` are converted. Other currencies and zero rates leave the
    amount unchanged. A missing rate yields null, or the original amount if ``on_missing_rate`` is ``"keep"``.
    """
    is_unusable_rate = (
        rate == 0 if on_missing_rate == "null" else coalesce(rate, lit(0)) == 0
    )
    return when(~code.isin(*converted) | is_unusable_rate, amount).otherwise(
        apply_rate(amount, rate)
    )


def sum_amount(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: return the exact sum of ``amount`` over rows matching ``where``, or 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else when(where, amount)
    return coalesce(F.sum(filtered_amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_seconds(col_name: str) -> Column:
    """Aggregate function: return the exact sum of seconds as a decimal to avoid overflow, or 0 for empty input."""
    return coalesce(F.sum(col(col_name).cast("decimal(38,0)")), lit(0))
