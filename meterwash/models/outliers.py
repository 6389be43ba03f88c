"""Outlier ranking by usage, unit price, exchange rate and time of day.

Each feature is scored within the record's peer group, since a normal price for one product can be
extreme for another. Numeric features are modelled with a Student's t distribution centred on the
group median and scaled by the interquartile range, which keeps the fit robust to outliers. Time of
day is modelled with the group's histogram. A feature's surprisal is the log-likelihood ratio of the
mode to the observed value, and a record's score is the sum of its surprisals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    unix_seconds,
    when,
)

from meterwash.functions.moments import binned_percentile
from meterwash.functions.text import first_matching_case
from meterwash.functions.timestamps import SECONDS_PER_DAY
from meterwash.functions.vocabulary import CONVERTED_CURRENCIES
from meterwash.operators.joins import join_skew_aware
from meterwash.operators.ordering import with_rank
from meterwash.schema import ROW_ORDER
from meterwash.sources.scratch import materialize

# Feature name -> (peer group keys, minimum scale as a log ratio).
NUMERIC_FEATURES = {
    "usage": (("sku_clean",), 0.25),
    "unit_price": (("sku_clean", "pricing_type_clean", "free_tier_clean"), 0.25),
    "fx_rate": (("currency_clean",), 0.05),
}
DISPLAY_COLUMNS = (
    "account_clean",
    "sku_clean",
    "ts_utc_corrected",
    "usage_seconds",
    "cost_inr",
    "fx_rate_clean",
)
COLUMNS = (
    *DISPLAY_COLUMNS,
    "pricing_type_clean",
    "free_tier_clean",
    "currency_clean",
    "region_clean",
)

# Smaller peer groups do not give a reliable baseline.
MIN_PEER_GROUP_SIZE = 10
# Degrees of freedom of the Student's t distribution.
DEGREES_OF_FREEDOM = 3
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def rank_outliers(clean_df: DataFrame) -> DataFrame:
    """Return each record with its feature surprisals, their sum ``anomaly_score``, ``main_reason`` and ``anomaly_rank``.

    A feature that is null, or whose peer group is too small, adds nothing to the score.
    """
    features_df = materialize(
        clean_df.select(ROW_ORDER, *COLUMNS).withColumns(_feature_columns())
    )
    scored_df = _with_hour_surprisal(features_df)
    for name, (peer_keys, min_scale) in NUMERIC_FEATURES.items():
        scored_df = _with_surprisal(scored_df, features_df, name, peer_keys, min_scale)

    surprisals = {name: col(f"{name}_surprise") for name in (*NUMERIC_FEATURES, "hour")}
    max_surprisal = greatest(*surprisals.values())
    reasons = {
        name: (surprisal == max_surprisal) & (surprisal > 0)
        for name, surprisal in surprisals.items()
    }
    scored_df = scored_df.select(
        ROW_ORDER,
        *DISPLAY_COLUMNS,
        *surprisals.values(),
        sum(surprisals.values()).alias("anomaly_score"),
        first_matching_case(reasons, default=None).alias("main_reason"),
    )
    return with_rank(scored_df, "anomaly_rank", [desc("anomaly_score"), ROW_ORDER])


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Numeric features use asinh, a log-like transform defined for values <= 0 too."""
    usage = col("usage_seconds")
    return {
        "usage": asinh(usage),
        "unit_price": when(
            usage > 0, asinh(3600 * col("cost_inr").cast("double") / usage)
        ),
        "fx_rate": when(
            col("currency_clean").isin(*CONVERTED_CURRENCIES), asinh("fx_rate_clean")
        ),
        "hour": floor(
            pmod(unix_seconds("ts_utc_corrected"), lit(SECONDS_PER_DAY)) / 3600
        ),
    }


def _with_surprisal(
    scored_df: DataFrame,
    features_df: DataFrame,
    name: str,
    peer_keys: Sequence[str],
    min_scale: float,
) -> DataFrame:
    quartiles = when(
        count(name) >= MIN_PEER_GROUP_SIZE,
        binned_percentile(col(name), [0.25, 0.5, 0.75], step=0.01),
    )
    stats_df = materialize(
        features_df.groupBy(*peer_keys).agg(
            count("*").alias("n_rows"), quartiles.alias("quartiles")
        )
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    robust_zscore = (col(name) - median) / greatest(
        (q3 - q1) / NORMAL_IQR, lit(min_scale)
    )
    surprisal = (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(F.pow(robust_zscore, 2) / DEGREES_OF_FREEDOM)
    )
    joined_df = join_skew_aware(
        scored_df, stats_df.drop("n_rows"), peer_keys, row_counts=stats_df
    )
    return joined_df.withColumn(f"{name}_surprise", coalesce(surprisal, lit(0.0))).drop(
        "quartiles"
    )


def _with_hour_surprisal(features_df: DataFrame) -> DataFrame:
    keys = ("region_clean", "hour")
    hourly_count = when(isnotnull("hour"), col("n_rows"))
    peak_count = F.max(hourly_count).over(Window.partitionBy("region_clean"))
    surprisal = coalesce(
        log((peak_count + MIN_PEER_GROUP_SIZE) / (hourly_count + MIN_PEER_GROUP_SIZE)),
        lit(0.0),
    )
    histogram_df = materialize(
        features_df.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .withColumn("hour_surprise", surprisal)
    )
    return join_skew_aware(
        features_df, histogram_df.drop("n_rows"), keys, row_counts=histogram_df
    )
