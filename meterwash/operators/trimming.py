"""Iterative outlier trimming: remove anomalies and rescore until none remain, exposing spikes masked by larger ones."""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    lit,
    sort_array,
    sqrt,
    struct,
)

from meterwash.functions.moments import (
    sample_stddev,
    has_anomaly,
    is_anomalous,
    build_moments,
    zscore,
)
from meterwash.functions.text import all_not_null
from meterwash.functions.vocabulary import ANOMALY_ZSCORE_THRESHOLD
from meterwash.operators.joins import broadcast_if_small, join_skew_aware
from meterwash.schema import ROW_ORDER, USAGE_GROUP
from meterwash.sources.scratch import materialize, temporary_folder

_VALUE_KEY = (*USAGE_GROUP, "usage_seconds")
_REMOVED_SCHEMA = "account_clean string, sku_clean string, usage_seconds bigint, round_no int, usage_zscore double"


def trim_anomalies(
    records: DataFrame,
    z_threshold: float = ANOMALY_ZSCORE_THRESHOLD,
    values_per_task: int = 1_000_000,
) -> DataFrame:
    """Return the removed records, each with the iteration that removed it (``round_no``) and its z-score at that point.

    Equal values are removed together, so the iterations run on each group's value counts and the
    records are read only once more, at the end. A group with at most ``values_per_task`` distinct
    values is trimmed within a single task. Larger groups use distributed jobs for each iteration.
    """
    usage_df = materialize(
        records.filter(all_not_null(*_VALUE_KEY)).select(ROW_ORDER, *_VALUE_KEY)
    )
    with temporary_folder(records.sparkSession, "trim") as temp_dir:
        counts = materialize(
            usage_df.groupBy(*_VALUE_KEY).agg(count("*").alias("n_rows")), temp_dir
        )
        large_groups = (
            counts.groupBy(*USAGE_GROUP).count().filter(col("count") > values_per_task)
        )
        large_groups = broadcast_if_small(
            materialize(large_groups.select(*USAGE_GROUP), temp_dir)
        )

        removed_dfs = [
            _trim_small_groups(
                counts.join(large_groups, list(USAGE_GROUP), "anti"), z_threshold
            )
        ]
        if not large_groups.isEmpty():
            removed_dfs += _trim_large_groups(
                counts.join(large_groups, list(USAGE_GROUP), "semi"),
                z_threshold,
                temp_dir,
            )
        removed_values = materialize(reduce(DataFrame.unionByName, removed_dfs))
        return join_skew_aware(
            usage_df, removed_values, _VALUE_KEY, "inner", row_counts=counts
        )


def _trim_small_groups(counts: DataFrame, z_threshold: float) -> DataFrame:
    """Run all iterations for groups known to fit in one task, vectorized across the groups of each Arrow batch."""

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = batch.drop_columns("counts")
            group_idx = batch["counts"].value_parent_indices().to_numpy()
            values, weights = (
                field.to_numpy() for field in batch["counts"].flatten().flatten()
            )
            for round_no in itertools.count(1):
                n = np.bincount(group_idx, weights)[group_idx]
                residuals = (
                    values
                    - np.bincount(group_idx, weights * values.astype(float))[group_idx]
                    / n
                )
                stddev = np.sqrt(
                    np.bincount(group_idx, weights * residuals**2)[group_idx]
                    / np.maximum(n - 1, 1)
                )
                zscores = residuals / np.where(stddev > 0, stddev, 1)
                is_outlier = np.abs(zscores) > z_threshold
                if not is_outlier.any():
                    break
                yield (
                    group_keys.take(group_idx[is_outlier])
                    .append_column("usage_seconds", pa.array(values[is_outlier]))
                    .append_column(
                        "round_no",
                        pa.array(np.full(is_outlier.sum(), round_no, np.int32)),
                    )
                    .append_column("usage_zscore", pa.array(zscores[is_outlier]))
                )
                is_active = ~is_outlier & (
                    np.bincount(group_idx, is_outlier)[group_idx] > 0
                )
                group_idx = group_idx[is_active]
                values = values[is_active]
                weights = weights[is_active]

    grouped_df = counts.groupBy(*USAGE_GROUP).agg(
        sort_array(collect_list(struct("usage_seconds", "n_rows"))).alias("counts"),
        F.sum("n_rows").alias("n"),
    )
    # Skip groups too small to contain an outlier: among n values, no absolute z-score can exceed (n - 1) / sqrt(n).
    return (
        grouped_df.filter((col("n") - 1) / sqrt("n") > z_threshold)
        .drop("n")
        .mapInArrow(trim_batches, _REMOVED_SCHEMA)
    )


def _trim_large_groups(
    counts: DataFrame, z_threshold: float, temp_dir: str
) -> Iterator[DataFrame]:
    """Yield the values removed in each iteration, using aggregations and joins that never hold a group in one task."""
    value = col("usage_seconds")
    weight = col("n_rows")
    moments = col("moments")
    is_outlier = is_anomalous(col("usage_zscore"), z_threshold)
    mean = F.sum(value.cast("double") * weight) / F.sum(weight)
    m2 = F.sum(F.pow(value - col("mean"), 2) * weight)
    weighted_moments = build_moments(
        F.sum(weight), first("mean"), m2, F.min(value), F.max(value)
    )

    for round_no in itertools.count(1):
        means = materialize(
            counts.groupBy(*USAGE_GROUP).agg(mean.alias("mean")), temp_dir
        )
        group_stats = (
            join_skew_aware(counts, means, USAGE_GROUP)
            .groupBy(*USAGE_GROUP)
            .agg(weighted_moments.alias("moments"))
        )
        active_groups = materialize(
            group_stats.filter(has_anomaly(moments, z_threshold)), temp_dir
        )
        if active_groups.isEmpty():
            return
        scored_df = join_skew_aware(counts, active_groups, USAGE_GROUP, "inner").select(
            *_VALUE_KEY,
            weight,
            zscore(value, moments["mean"], sample_stddev(moments)).alias(
                "usage_zscore"
            ),
        )
        scored_df = materialize(scored_df, temp_dir)
        yield scored_df.filter(is_outlier).select(
            *_VALUE_KEY, lit(round_no).alias("round_no"), "usage_zscore"
        )
        counts = scored_df.filter(~is_outlier).drop("usage_zscore")
