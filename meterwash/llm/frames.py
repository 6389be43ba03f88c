"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

# Composite key that distinguishes rows even when IDs are null or duplicated.
ROW_KEY = ("doc_id", "row_hash")


def row_hash() -> Column:
    """Return a hash of the document's ID and text."""
    return xxhash64("doc_id", "text").alias("row_hash")


def pack_row(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and pack the input into a ``row`` struct, avoiding name collisions with internal columns."""
    return rows.select(struct("*").alias("row"), *columns)


def unpack_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_row` and add ``result_columns``, replacing any with the same name."""
    input_names = rows.schema["row"].dataType.names
    lowercase_names = {name.lower() for name in input_names}
    return rows.select(
        *(
            result_columns.get(name.lower(), col("row")[name]).alias(name)
            for name in input_names
        ),
        *(
            column.alias(name)
            for name, column in result_columns.items()
            if name not in lowercase_names
        ),
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark inlines a projected column's expression into the filters and array lambdas that use it, where it
    would be re-evaluated for every element. A single-row generator acts as an optimization barrier.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def using(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separator: str) -> Column:
    """Split ``text`` on the ``separator`` regex and drop empty tokens. A null text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), separator), "")
