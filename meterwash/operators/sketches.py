"""Estimates for exports too large to profile exactly. Each takes one pass, and only sketches are shuffled."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    try_divide,
)

from meterwash.functions.text import all_not_null
from meterwash.operators.profile import sampling_hash
from meterwash.operators.reshape import unpivot


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], log_buckets: int = 15
) -> DataFrame:
    """Return the exact non-null count ``n_filled`` and the approximate ``n_distinct`` for each text column.

    A HyperLogLog sketch with 2^15 buckets uses 32 KB and has a standard error of 0.6%.
    """
    sketches = df.agg(
        *(
            struct(
                count(name).alias("n_filled"),
                hll_sketch_estimate(hll_sketch_agg(name, log_buckets)).alias(
                    "n_distinct"
                ),
            ).alias(name)
            for name in columns
        )
    )
    return sketches.unpivot([], list(columns), "column_name", "counts").select(
        "column_name", "counts.*"
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Return every ``raw_value`` with a relative frequency of at least ``support``, along with ``n_estimate``.

    Estimates are off by at most ``error`` times the row count, so no value with a frequency below
    ``support - 2 * error`` is returned.
    """
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the row count.
    max_items_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (support - 2 * error))
    sketches = df.agg(
        count("*").alias("_rows"),
        *(
            call_function(
                "approx_top_k", name, lit(top_k), lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ),
    )
    return (
        sketches.unpivot("_rows", list(columns), "column_name", "items")
        .select(
            "_rows", "column_name", inline("items").alias("raw_value", "n_estimate")
        )
        .filter(
            isnotnull("raw_value")
            & (col("n_estimate") >= (support - error) * col("_rows"))
        )
        .drop("_rows")
    )


def estimate_usage_quantiles(
    clean_df: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    sketch_size: int = 4096,
) -> DataFrame:
    """Return ``n_usage`` and approximate usage quantiles per SKU, in columns named ``p05``, ``p50`` and so on.

    A KLL sketch of size 4096 has a rank error below 0.1%. It stores 64-bit values exactly, so each
    quantile is a value that occurs in the data.
    """
    sketches = (
        clean_df.filter(all_not_null("sku_clean", "usage_seconds"))
        .groupBy("sku_clean")
        .agg(
            count("*").alias("n_usage"),
            kll_sketch_agg_bigint("usage_seconds", sketch_size).alias("sketch"),
        )
    )
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(f"p{p:02}")
        for p in percentiles
    )
    return sketches.select("sku_clean", "n_usage", *quantiles)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each record with probability ``fraction``. The sample does not depend on partitioning or file layout."""
    return df.filter(sampling_hash(seed) < (2 * fraction - 1) * 2.0**63)


def estimate_proportions(
    df: DataFrame, sample_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Return the ``share`` of sampled rows that satisfy each ``measure``, along with ``n_rows`` and ``n_sampled``."""
    sample_counts = sample_df.agg(
        count("*").alias("n_sampled"),
        *(count_if(cond).alias(name) for name, cond in measures.items()),
    )
    combined_df = sample_counts.unionByName(
        df.agg(count("*").alias("n_rows")), allowMissingColumns=True
    )
    totals = combined_df.agg(*(F.sum(name).alias(name) for name in combined_df.columns))
    proportions = {name: {"share": try_divide(name, "n_sampled")} for name in measures}
    count_cols = ["n_rows", "n_sampled"]
    return unpivot(totals, "measure", proportions, keep=count_cols).select(
        "measure", *count_cols, "share"
    )
