"""Reshaping from wide to long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def unpivot(
    df: DataFrame,
    label_col: str,
    rows: Mapping[str, Mapping[str, Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand each row of ``df`` into one row per entry of ``rows``: its key in ``label_col``, then its columns.

    This lets reports compute all their metrics in a single pass and still return one row per metric.
    """
    structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(column) for column, value in columns.items())
        )
        for name, columns in rows.items()
    ]
    return df.select(*keep, inline(array(*structs)))
