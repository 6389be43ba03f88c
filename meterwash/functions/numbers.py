"""Exact numeric parsing that never raises on malformed input.

A valid number has an optional sign, ASCII digits with an optional decimal point, and an optional exponent.
Spark's casts are more permissive (``12d``, ``NaN``, non-ASCII digits) and are slow on invalid
input, so every cast here is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    rpad,
    substring_index,
    try_add,
    try_multiply,
    when,
)

from meterwash.functions.text import whole

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"

# A digit this far from the decimal point overflows any decimal type or is rounded away.
_MAX_DECIMAL_SHIFT = 40
# The product of a nine-digit chunk and any 32-bit factor fits in 64 bits.
_CHUNK_DIGITS = 9


def finite_double(text: Column) -> Column:
    """Parse a string as a double. Invalid or out-of-range input yields null, never NaN or infinity."""
    value = when(text.rlike(whole(NUMBER_PATTERN)), text.cast("double"))
    return when(F.abs(value) < float("inf"), value)


def plain_number(text: Column) -> Column:
    """Convert a numeric string to plain decimal notation without losing precision; null for invalid input."""
    return when(text.rlike(whole(DECIMAL_PATTERN)), text).when(
        text.rlike(whole(NUMBER_PATTERN)), _expand_scientific_notation(text)
    )


def _expand_scientific_notation(text: Column) -> Column:
    """Apply the exponent by zero-padding the digits and shifting the decimal point."""
    max_shift = length(text) + _MAX_DECIMAL_SHIFT
    exponent = substring_index(lower(text), "e", -1).cast("double")
    shift = greatest(-max_shift, least(max_shift, exponent)).cast("int")
    padding = repeat(lit("0"), max_shift)
    digits = concat(padding, regexp_replace(text, r"[eE].*|[^0-9]", ""), padding)
    point_pos = max_shift + length(regexp_extract(text, r"\A[+-]?([0-9]*)", 1)) + shift
    sign = when(text.startswith("-"), "-").otherwise("")
    return concat(sign, overlay(digits, lit("."), point_pos + 1, 0))


def truncated_product(plain: Column, factor: Column) -> Column:
    """Multiply a plain decimal string by an integer and truncate toward zero; null on 64-bit overflow.

    The fractional part uses long multiplication from right to left, keeping only the carry. This is
    exact for any number of digits, whereas doubles would turn 4.1 minutes into 245 seconds.
    """

    def propagate_carry(carry: Column, chunk: Column) -> Column:
        product = rpad(chunk, _CHUNK_DIGITS, "0").cast("bigint") * factor + carry
        return call_function("div", product, lit(10**_CHUNK_DIGITS))

    zero = lit(0).cast("bigint")
    fraction_text = substring_index(plain, ".", -1)
    chunks = regexp_extract_all(fraction_text, lit(f"[0-9]{{1,{_CHUNK_DIGITS}}}"), 0)
    fraction_carry = (
        when(~plain.contains("."), zero)
        .when(
            octet_length(fraction_text) <= _CHUNK_DIGITS,
            propagate_carry(zero, fraction_text),
        )
        .otherwise(aggregate(reverse(chunks), zero, propagate_carry))
    )
    integer_text = substring_index(plain, ".", 1)
    integer_part = when(integer_text.isin("", "+", "-"), zero).otherwise(
        integer_text.try_cast("bigint")
    )
    sign = when(plain.startswith("-"), -1).otherwise(1)
    return try_add(try_multiply(integer_part, factor), sign * fraction_carry)
