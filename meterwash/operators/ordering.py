"""Ranks, running totals and exact medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
)

from meterwash.operators.joins import join_null_safe
from meterwash.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``weight`` within each group as ``output_col``, along with ``group_total``.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned evenly
    and each partition's running total is offset by the sum of the preceding partitions. The partitioned
    data is materialized because Spark resamples the range boundaries on every recomputation.
    """
    partitioned_df = df.withColumn("_weight", weight).repartitionByRange(
        *groups, *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id())
    )

    partition_key = [*groups, "_slice"]
    group_window = Window.partitionBy(*groups).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = (
        partitioned_df.groupBy(*partition_key)
        .agg(F.sum("_weight").alias("_total"))
        .select(
            *partition_key,
            coalesce(F.sum("_total").over(preceding_window), lit(0)).alias("_before"),
            F.sum("_total").over(full_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_null_safe(partitioned_df, partition_offsets, partition_key)
        .withColumn(output_col, col("_before") + F.sum("_weight").over(running_window))
        .drop("_weight", "_slice", "_before")
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    return with_running_total(df, output_col, lit(1), order_by, groups).drop(
        "group_total"
    )


def get_top_ranked(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based rank. Each task emits at most ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def compute_exact_medians(
    counts: DataFrame, groups: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's ``median`` from distinct non-null values and their frequencies in ``weight_col``."""
    counts = counts.filter(isnotnull(value_col)).select(*groups, value_col, weight_col)
    cumulative_df = with_running_total(
        counts, "reached", col(weight_col), [value_col], groups
    )
    running_total = col("reached")
    total = col("group_total")
    middle_df = cumulative_df.filter(
        (2 * (running_total - col(weight_col)) <= total) & (2 * running_total >= total)
    )
    return middle_df.groupBy(*groups).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )
