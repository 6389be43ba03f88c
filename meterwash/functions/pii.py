"""Heuristic masking of email addresses, phone numbers and names after cue words. Does not guarantee anonymization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, when

from meterwash.functions.text import holds

# PII patterns and their replacements. An email address starts at the first word boundary in a run of address
# characters. Each run is tried only once to keep matching linear; group 1 captures the prefix before the address.
ADDRESS = r"(?U)(?:\G|(?<![\w.+-]))(?>([.+-]*?)\b)[\w.+-]++@[\w-]++\.[a-zA-Z]{2,}+\b"
ADDRESS_MASK = "***@***.***"
PHONE = r"(?U)\b\+?\d[\d\s-]{8,14}\d\b"
PHONE_MASK = "***-***-****"
NAME = r"(?U)\b(by|contact|from|for)\s+[A-Z][a-z]+\s[A-Z][a-z]+"
NAME_MASK = "$1 [MASKED]"

# Ten or more consecutive digits may be a phone number that masking missed.
LONG_NUMBER_PATTERN = r"(?U)\d{10,}"


def mask(text: Column) -> Column:
    """Mask email addresses, phone numbers and names, in that order, leaving all other text unchanged."""
    emails_masked = when(
        text.contains("@"), regexp_replace(text, ADDRESS, f"$1{ADDRESS_MASK}")
    ).otherwise(text)
    return regexp_replace(
        regexp_replace(emails_masked, PHONE, PHONE_MASK), NAME, NAME_MASK
    )


def strip_email_masks(masked_text: Column) -> Column:
    """Replace each email mask with a space so that its ``@`` is not detected as PII."""
    return replace(masked_text, lit(ADDRESS_MASK), lit(" "))


def contains_pii(text: Column) -> Column:
    """Return whether the text contains an ``@`` or a long sequence of digits."""
    return holds(text.contains("@") | text.rlike(LONG_NUMBER_PATTERN))
