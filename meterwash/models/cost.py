"""INR cost imputation for paid records whose amount or exchange rate cannot be parsed.

Cost is usage seconds times a rate. The rate is the median over training records with the same
product, pricing type and region, falling back to the next rollup level when there are too few.
The median is robust to records whose unit or decimal separator was parsed incorrectly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    exp,
    grouping_id,
    lit,
    log,
    percentile_approx,
    when,
)

from meterwash.functions.moments import binned_percentile
from meterwash.functions.vocabulary import CONVERTED_CURRENCIES, BASE_CURRENCY, PAID
from meterwash.models.holdout import HOLDOUT, TRAINING, assign_holdout_split
from meterwash.operators.joins import join_skew_aware
from meterwash.schema import ROW_ORDER
from meterwash.sources.scratch import materialize

# Ordered from most to least predictive.
FEATURES = ("sku_clean", "pricing_type_clean", "region_clean")
COLUMNS = (
    *FEATURES,
    "usage_seconds",
    "free_tier_clean",
    "cost_inr",
    "currency_clean",
    "fx_rate_clean",
)


def impute_missing_cost(clean_df: DataFrame, min_records: int = 3) -> DataFrame:
    """Return ``predicted_inr`` for paid records with no cost (subset ``missing``) and for the holdout set."""
    cost = col("cost_inr")
    usage = col("usage_seconds")
    currency = col("currency_clean")
    is_cost_in_inr = (currency == BASE_CURRENCY) | (
        currency.isin(*CONVERTED_CURRENCIES) & (col("fx_rate_clean") > 0)
    )
    subset = when(cost.isNull(), "missing").when(
        (cost > 0) & is_cost_in_inr, assign_holdout_split()
    )
    paid_df = clean_df.filter(
        (usage > 0) & (col("free_tier_clean") == PAID) & subset.isNotNull()
    )
    features_df = materialize(
        paid_df.select(ROW_ORDER, subset.alias("subset"), cost, usage, *FEATURES)
    )

    rates_df = materialize(
        features_df.filter(col("subset") == TRAINING)
        .rollup(*FEATURES)
        .agg(
            (len(FEATURES) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("n_records"),
            exp(binned_percentile(log(cost.cast("double") / usage), 0.5)).alias("rate"),
        )
        .filter((col("n_records") >= min_records) | (col("depth") == 0))
    )

    global_rate = rates_df.filter("depth = 0").agg(F.max("rate")).first()[0]
    inference_df = features_df.filter(col("subset") != TRAINING).withColumn(
        "best_rate", lit(global_rate).cast("double")
    )
    for depth in range(1, len(FEATURES) + 1):
        keys = FEATURES[:depth]
        inference_df = join_skew_aware(
            inference_df,
            rates_df.filter(col("depth") == depth).select(*keys, "rate"),
            keys,
        )
        inference_df = inference_df.withColumn(
            "best_rate", coalesce("rate", "best_rate")
        ).drop("rate")
    return inference_df.select(
        ROW_ORDER, "subset", cost, (col("best_rate") * usage).alias("predicted_inr")
    )


def holdout_error(predictions_df: DataFrame) -> float | None:
    """Return the median relative error on the holdout set, or None if it is empty."""
    relative_error = F.abs(col("predicted_inr") / col("cost_inr") - 1)
    return (
        predictions_df.filter(col("subset") == HOLDOUT)
        .agg(percentile_approx(relative_error, 0.5))
        .first()[0]
    )
