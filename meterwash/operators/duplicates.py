"""Duplicate detection and removal. Keys are compared with exact, null-safe equality.

Keys can be heavily skewed: one record may be repeated billions of times, and all records without a
parseable timestamp share one key per account and product. Every operator here therefore does a
map-side reduction before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from meterwash.functions.text import all_not_null
from meterwash.operators.joins import join_skew_aware
from meterwash.schema import DUPLICATE_KEY, ROW_ORDER
from meterwash.sources.scratch import materialize

# Duplicates that match on these columns are the same charge, regardless of raw formatting.
AMOUNT_COLUMNS = ("usage_seconds", "cost_clean", "currency_clean")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str] = DUPLICATE_KEY,
    order_by: Column | str = ROW_ORDER,
) -> DataFrame:
    """Return the first record for each key.

    Spark plans a filter on the first row number as a window group limit on both sides of the
    shuffle, so each task shuffles at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Return the first record for each key, with the key's record count as ``n_copies``."""
    non_key_columns = [name for name in df.columns if name not in keys]
    grouped_df = df.groupBy(*keys).agg(
        min_by(struct(*non_key_columns), ROW_ORDER).alias("_first"),
        count("*").alias("n_copies"),
    )
    return grouped_df.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns), "n_copies"
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY, *extra_aggs: Column
) -> DataFrame:
    """Return a materialized table of duplicate keys with ``first_row_order``, ``n_rows`` and any ``extra_aggs``."""
    key_stats_df = df.groupBy(*keys).agg(
        F.min(ROW_ORDER).alias("first_row_order"),
        count("*").alias("n_rows"),
        *extra_aggs,
    )
    return materialize(key_stats_df.filter("n_rows > 1"))


def flag_duplicates(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Add ``first_row_order``, the position of each key's first record, and set ``duplicate_flag`` on the rest."""
    duplicate_keys_df = find_duplicate_keys(df, keys)
    return (
        join_skew_aware(
            df, duplicate_keys_df.drop("n_rows"), keys, row_counts=duplicate_keys_df
        )
        .withColumn("first_row_order", coalesce("first_row_order", ROW_ORDER))
        .withColumn("duplicate_flag", col(ROW_ORDER) != col("first_row_order"))
    )


def find_clock_skew_duplicates(clean_df: DataFrame) -> DataFrame:
    """Return likely double charges: clean records that duplicate an earlier one after clock skew correction.

    ``same_amounts`` indicates whether usage, cost and currency match the earlier record.
    """
    keys = ("ts_utc_corrected", "account_clean", "sku_clean")
    candidates_df = clean_df.filter(all_not_null(*keys)).select(
        ROW_ORDER, *keys, "cost_inr", struct(*AMOUNT_COLUMNS).alias("amounts")
    )
    candidates_df = materialize(candidates_df)
    duplicate_keys_df = find_duplicate_keys(
        candidates_df, keys, min_by("amounts", ROW_ORDER).alias("first_amounts")
    )
    return (
        join_skew_aware(
            candidates_df,
            duplicate_keys_df,
            keys,
            "inner",
            row_counts=duplicate_keys_df,
        )
        .filter(col(ROW_ORDER) != col("first_row_order"))
        .withColumn("same_amounts", col("amounts") == col("first_amounts"))
        .select(
            ROW_ORDER,
            "first_row_order",
            "account_clean",
            "sku_clean",
            "ts_utc_corrected",
            "cost_inr",
            "same_amounts",
        )
    )
