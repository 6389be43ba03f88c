"""Mergeable summary statistics for computing mean and standard deviation incrementally.

Moments are stored as a struct of the count ``n``, the ``mean``, the sum of squared deviations from
the mean ``m2``, the minimum ``low`` and the maximum ``high``. Unlike a raw sum of squares, this avoids
overflow and catastrophic cancellation, and the minimum and maximum identify constant input exactly.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    percentile,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from meterwash.functions.text import holds
from meterwash.functions.vocabulary import ANOMALY_ZSCORE_THRESHOLD


def aggregate_moments(col_name: str, window: WindowSpec | None = None) -> Column:
    """Aggregate function: compute the moments of an integer column's non-null values, per group or window frame."""
    exact_sum = F.sum(col(col_name).cast("decimal(38,0)"))
    aggs = [
        count(col_name),
        exact_sum,
        var_pop(col_name),
        F.min(col_name),
        F.max(col_name),
    ]
    n, total, variance, min_value, max_value = (
        aggs if window is None else (agg.over(window) for agg in aggs)
    )
    return build_moments(
        n, try_divide(total.cast("double"), n), variance * n, min_value, max_value
    )


def build_moments(
    n: Column, mean: Column, m2: Column, min_value: Column, max_value: Column
) -> Column:
    """Build a moments struct, eliminating floating-point error when all values are equal."""
    is_constant = min_value == max_value
    return struct(
        n.alias("n"),
        when(is_constant, min_value.cast("double")).otherwise(mean).alias("mean"),
        when(is_constant, 0.0).otherwise(m2).alias("m2"),
        min_value.alias("low"),
        max_value.alias("high"),
    )


def merged(first: Column, second: Column) -> Column:
    """Merge the moments of two disjoint sets of values (Chan, Golub and LeVeque, 1979). Either may be null."""
    n = first["n"] + second["n"]
    delta = second["mean"] - first["mean"]
    weight = second["n"] / n
    combined = build_moments(
        n,
        first["mean"] + delta * weight,
        first["m2"] + second["m2"] + delta * delta * first["n"] * weight,
        least(first["low"], second["low"]),
        greatest(first["high"], second["high"]),
    )
    return (
        when(first["low"].isNull(), coalesce(second, first))
        .when(second["low"].isNull(), first)
        .otherwise(combined)
    )


def sample_stddev(moments: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return when(moments["n"] > 1, sqrt(moments["m2"] / (moments["n"] - 1)))


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of a value. A standard deviation of 0 is treated as 1."""
    return (value - mean) / when(stddev == 0, 1.0).otherwise(stddev)


def is_anomalous(score: Column, threshold: float = ANOMALY_ZSCORE_THRESHOLD) -> Column:
    """Return whether the absolute z-score is strictly greater than ``threshold``; false for a null score."""
    return holds(F.abs(score) > threshold)


def has_anomaly(moments: Column, threshold: float = ANOMALY_ZSCORE_THRESHOLD) -> Column:
    """Return whether any aggregated value is anomalous. Only the minimum and maximum need to be checked."""
    mean = moments["mean"]
    max_deviation = greatest(moments["high"] - mean, mean - moments["low"])
    return is_anomalous(try_divide(max_deviation, sample_stddev(moments)), threshold)


def binned_percentile(
    log_value: Column, quantiles: float | list[float], step: float = 0.001
) -> Column:
    """Aggregate function: compute percentiles of log-scaled values rounded to multiples of ``step``.

    The aggregation buffer holds one count per distinct value. Log values span a narrow range, so rounding
    bounds their cardinality, and unlike an approximate sketch the result is independent of row order.
    """
    return percentile(rint(log_value / step) * step, quantiles)
