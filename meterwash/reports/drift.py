"""Distribution drift between the clean values of each late delivery and the baseline export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from meterwash.operators.duplicates import first_per_key
from meterwash.operators.joins import join_null_safe, join_skew_aware
from meterwash.operators.ordering import with_running_total
from meterwash.operators.reshape import unpivot
from meterwash.schema import ROW_ORDER
from meterwash.sources.scratch import materialize

CATEGORICAL_COLUMNS = (
    "sku_clean",
    "region_clean",
    "currency_clean",
    "pricing_type_clean",
    "price_version_clean",
    "department_clean",
)
NUMERIC_COLUMNS = ("usage_seconds", "cost_inr")

# Wide enough to represent any bigint second count or monetary amount exactly.
_NUMBER_TYPE = "decimal(21,2)"
_DRIFT_KEY = ("delivery_no", "column_name")


def delivery_drift(export_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Compute null rates, ``distance`` from the export and the new-value count ``n_new`` per delivery and column.

    For :data:`CATEGORICAL_COLUMNS`, ``distance`` is the total variation distance and a value is new if it is
    absent from the export. For :data:`NUMERIC_COLUMNS`, it is the Kolmogorov-Smirnov statistic and a value is
    new if it is outside the export's range. Both metrics are exact, and null if either side has no non-null
    values. Redelivered rows are counted once.
    """
    baseline_counts_df = _count_values(export_df, [])
    delivery_counts_df = _count_values(
        first_per_key(deliveries_df, [ROW_ORDER], "delivery_no"), ["delivery_no"]
    )
    baseline_totals_df = _count_totals(baseline_counts_df, ["column_name"]).toDF(
        "column_name", "n_baseline_rows", "n_baseline_values"
    )
    totals_df = materialize(
        _count_totals(delivery_counts_df, _DRIFT_KEY).join(
            baseline_totals_df, "column_name", "left"
        )
    )
    drift_df = _compute_categorical_drift(
        baseline_counts_df, delivery_counts_df, totals_df
    ).unionByName(_compute_numeric_drift(baseline_counts_df, delivery_counts_df))
    has_baseline = col("n_baseline_values") > 0
    return join_null_safe(totals_df, drift_df, _DRIFT_KEY, "left").select(
        *_DRIFT_KEY,
        "n_rows",
        expr("(n_rows - n_values) / n_rows").alias("null_share"),
        expr("(n_baseline_rows - n_baseline_values) / n_baseline_rows").alias(
            "baseline_null_share"
        ),
        *(when(has_baseline, col(name)).alias(name) for name in ("distance", "n_new")),
    )


def _count_values(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each categorical ``label`` or numeric ``number`` per column."""
    null_label = lit(None).cast("string")
    null_number = lit(None).cast(_NUMBER_TYPE)
    value_exprs = {
        name: {"label": col(name), "number": null_number}
        for name in CATEGORICAL_COLUMNS
    }
    value_exprs |= {
        name: {"label": null_label, "number": col(name).cast(_NUMBER_TYPE)}
        for name in NUMERIC_COLUMNS
    }
    values_df = unpivot(df, "column_name", value_exprs, keep=group_columns)
    return materialize(values_df.groupBy(*values_df.columns).agg(count("*").alias("n")))


def _count_totals(counts_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    non_null_count = F.sum(
        when(isnull("label") & isnull("number"), 0).otherwise(col("n"))
    )
    return counts_df.groupBy(*group_columns).agg(
        F.sum("n").alias("n_rows"), non_null_count.alias("n_values")
    )


def _compute_categorical_drift(
    baseline_counts_df: DataFrame, delivery_counts_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Compute the total variation distance and new-value count for categorical columns.

    Increases and decreases in share sum to the same amount, so only labels present in the delivery are needed.
    """
    baseline_labels_df = baseline_counts_df.select(
        "column_name", "label", col("n").alias("n_known")
    )
    labels_df = delivery_counts_df.dropna(subset="label").join(
        baseline_labels_df, ["column_name", "label"], "left"
    )
    baseline_share = try_divide(coalesce("n_known", lit(0)), "n_baseline_values")
    share_increase = greatest(col("n") / col("n_values") - baseline_share, lit(0.0))
    n_new = F.sum(when(isnull("n_known"), col("n")).otherwise(0))
    grouped = join_skew_aware(labels_df, totals_df, _DRIFT_KEY).groupBy(*_DRIFT_KEY)
    return grouped.agg(F.sum(share_increase).alias("distance"), n_new.alias("n_new"))


def _compute_numeric_drift(
    baseline_counts_df: DataFrame, delivery_counts_df: DataFrame
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic and out-of-range count for numeric columns.

    The empirical CDFs differ most at or just below one of the delivery's values, so only those are evaluated.
    """
    join_key = ["column_name", "number"]
    delivery_count = col("n")
    baseline_count = col("n_known")
    delivery_values_df = delivery_counts_df.dropna(subset="number")
    points_df = (
        baseline_counts_df.dropna(subset="number")
        .select(*join_key, "n")
        .union(delivery_values_df.select(*join_key, lit(0)))
    )
    points_df = points_df.groupBy(*join_key).agg(F.sum("n").alias("n_known"))
    baseline_cumsum_df = with_running_total(
        points_df, "known_up_to", baseline_count, ["number"], ["column_name"]
    )
    baseline_cumsum_df = baseline_cumsum_df.withColumnRenamed(
        "group_total", "known_total"
    )
    joined_df = with_running_total(
        delivery_values_df, "up_to", delivery_count, ["number"], _DRIFT_KEY
    ).join(baseline_cumsum_df, join_key)

    delivery_cumsum, delivery_total, baseline_cumsum, baseline_total = map(
        col, ("up_to", "group_total", "known_up_to", "known_total")
    )
    cdf_diff_at = delivery_cumsum / delivery_total - try_divide(
        baseline_cumsum, baseline_total
    )
    cdf_diff_below = (delivery_cumsum - delivery_count) / delivery_total - try_divide(
        baseline_cumsum - baseline_count, baseline_total
    )
    is_out_of_range = (baseline_cumsum == 0) | (
        baseline_cumsum - baseline_count == baseline_total
    )
    return joined_df.groupBy(*_DRIFT_KEY).agg(
        F.max(greatest(F.abs(cdf_diff_at), F.abs(cdf_diff_below))).alias("distance"),
        F.sum(when(is_out_of_range, delivery_count).otherwise(0)).alias("n_new"),
    )
