"""Usage baselines per account and product, and z-score anomaly detection against them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    unix_seconds,
    when,
)

from meterwash.functions.moments import (
    sample_stddev,
    has_anomaly,
    is_anomalous,
    merged,
    aggregate_moments,
    zscore,
)
from meterwash.functions.text import all_not_null
from meterwash.functions.timestamps import SECONDS_PER_DAY
from meterwash.functions.vocabulary import ANOMALY_ZSCORE_THRESHOLD
from meterwash.operators.joins import join_skew_aware
from meterwash.schema import ROW_ORDER, USAGE_GROUP
from meterwash.sources.scratch import materialize


def usage_moments(df: DataFrame) -> DataFrame:
    """Aggregate ``n_rows`` and mergeable usage ``moments`` per account and product. Also supports streaming input.

    Groups with a null account or product are kept, because downstream joins need to know if they are hot keys.
    """
    return df.groupBy(*USAGE_GROUP).agg(
        count("*").alias("n_rows"), aggregate_moments("usage_seconds").alias("moments")
    )


def baseline(moments_df: DataFrame) -> DataFrame:
    """Derive ``n_usage``, ``mean_usage`` and ``std_usage`` per non-null account and product from :func:`usage_moments`."""
    moments = col("moments")
    return moments_df.filter(all_not_null(*USAGE_GROUP)).select(
        *USAGE_GROUP,
        moments["n"].alias("n_usage"),
        moments["mean"].alias("mean_usage"),
        sample_stddev(moments).alias("std_usage"),
    )


def anomalous_baselines(
    moments_df: DataFrame, zscore_threshold: float = ANOMALY_ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the :func:`baseline` of groups whose minimum or maximum usage is beyond ``zscore_threshold``."""
    return baseline(moments_df.filter(has_anomaly(col("moments"), zscore_threshold)))


def attach_baseline(df: DataFrame) -> DataFrame:
    """Join each record to the :func:`baseline` of its account and product. The baseline includes the record itself."""
    moments_df = materialize(usage_moments(df))
    return join_skew_aware(df, baseline(moments_df), USAGE_GROUP, row_counts=moments_df)


def score_usage(
    df: DataFrame, zscore_threshold: float = ANOMALY_ZSCORE_THRESHOLD
) -> DataFrame:
    """Add ``usage_zscore`` and ``anomaly_flag`` to records that already have baseline columns."""
    score = zscore(col("usage_seconds"), col("mean_usage"), col("std_usage"))
    scored_df = df.withColumn("usage_zscore", score)
    return scored_df.withColumn(
        "anomaly_flag", is_anomalous(col("usage_zscore"), zscore_threshold)
    )


def flag_anomalies(
    df: DataFrame, zscore_threshold: float = ANOMALY_ZSCORE_THRESHOLD
) -> DataFrame:
    """Score each record against its account and product baseline, and flag those beyond ``zscore_threshold``."""
    return score_usage(attach_baseline(df), zscore_threshold).drop(
        "n_usage", "mean_usage", "std_usage"
    )


def flag_anomalies_from_moments(
    df: DataFrame,
    moments_df: DataFrame,
    zscore_threshold: float = ANOMALY_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Add ``anomaly_flag`` using materialized :func:`usage_moments` that already include the records in ``df``.

    Only the few groups that contain an anomaly are joined, which avoids shuffling wide records up
    to a much larger scale. The baseline and score columns are populated only for those groups.
    """
    baselines_df = anomalous_baselines(moments_df, zscore_threshold)
    return score_usage(
        join_skew_aware(df, baselines_df, USAGE_GROUP, row_counts=moments_df),
        zscore_threshold,
    )


def rolling_anomalies(
    clean_df: DataFrame,
    days: int = 30,
    min_history: int = 10,
    zscore_threshold: float = ANOMALY_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Score each clean record against the preceding ``days`` of usage for the same account and product.

    A sliding window frame would put a whole group in one task and re-aggregate the history for every
    record. Instead, time is bucketed into blocks as long as the lookback period. A record's history is
    a prefix of its own block plus a suffix of the previous block, and both are running aggregates.
    Clean records have distinct timestamps, so a block's row count is bounded by its length in seconds.
    """
    lookback_seconds = days * SECONDS_PER_DAY
    epoch_seconds = unix_seconds("ts_utc_corrected")
    is_scored = col("scored")
    blocks_df = (
        clean_df.filter(all_not_null(*USAGE_GROUP, "ts_utc_corrected", "usage_seconds"))
        .withColumn("scored", explode(lit([True, False])))
        .select(
            ROW_ORDER,
            *USAGE_GROUP,
            (floor(epoch_seconds / lookback_seconds) + (~is_scored).cast("int")).alias(
                "block"
            ),
            pmod(epoch_seconds, lit(lookback_seconds)).alias("offset"),
            when(is_scored, col("usage_seconds")).alias("usage_seconds"),
            when(~is_scored, col("usage_seconds")).alias("usage_a_block_ago"),
        )
    )
    block_window = Window.partitionBy(*USAGE_GROUP, "block")
    prefix_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_moments = {
        "newer": aggregate_moments("usage_seconds", prefix_window),
        "older": aggregate_moments("usage_a_block_ago", suffix_window),
    }

    history = col("history")
    score = when(
        history["n"] >= min_history,
        zscore(col("usage_seconds"), history["mean"], sample_stddev(history)),
    )
    return (
        blocks_df.withColumns(partial_moments)
        .filter(isnotnull("usage_seconds"))
        .withColumn("history", merged(col("older"), col("newer")))
        .withColumns({"n_history": history["n"], "rolling_zscore": score})
        .select(ROW_ORDER, *USAGE_GROUP, "usage_seconds", "n_history", "rolling_zscore")
        .withColumn(
            "rolling_flag", is_anomalous(col("rolling_zscore"), zscore_threshold)
        )
    )
