"""Forward-fill missing or invalid exchange rates to compute INR costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, struct, when

from meterwash.functions.amounts import apply_rate
from meterwash.functions.text import holds
from meterwash.functions.timestamps import utc_date
from meterwash.functions.vocabulary import CONVERTED_CURRENCIES
from meterwash.operators.joins import join_null_safe, join_skew_aware
from meterwash.schema import ROW_ORDER
from meterwash.sources.scratch import materialize

_CURRENCY_TIME_KEY = ("currency_clean", "ts_utc_corrected")
_CURRENCY_DAY_KEY = ("currency_clean", "day")


def fill_missing_rates(clean_df: DataFrame) -> DataFrame:
    """Return foreign-currency records with a null, zero or negative rate, converted at a forward-filled rate.

    The rate comes from a donor: the latest record in the same currency with a positive rate and an
    equal or earlier timestamp. Ties go to the highest ``row_order``. Records with a null timestamp
    are neither filled nor used as donors.
    """
    foreign_df = clean_df.filter(
        col("currency_clean").isin(*CONVERTED_CURRENCIES)
    ).select(
        ROW_ORDER,
        *_CURRENCY_TIME_KEY,
        "cost_clean",
        "fx_rate_clean",
        holds(col("fx_rate_clean") > 0).alias("has_rate"),
    )
    foreign_df = materialize(foreign_df)
    donors_df = materialize(_find_donors_per_second(foreign_df))
    return join_skew_aware(
        foreign_df.filter("NOT has_rate"),
        donors_df,
        _CURRENCY_TIME_KEY,
        row_counts=donors_df,
    ).select(
        ROW_ORDER,
        *_CURRENCY_TIME_KEY,
        "cost_clean",
        col(f"donor.{ROW_ORDER}").alias("donor_row_order"),
        col("donor.fx_rate_clean").alias("fx_rate_filled"),
        apply_rate(col("cost_clean"), col("donor.fx_rate_clean")).alias(
            "cost_inr_filled"
        ),
    )


def _find_donors_per_second(foreign_df: DataFrame) -> DataFrame:
    """Return the ``donor`` for each currency and second that has records to fill, counted in ``n_rows``.

    Currency has low cardinality, so a window over all of a currency's records would not scale. Records
    are pre-aggregated to one row per second; one window runs within each day, and another across days.
    """
    is_donor = col("has_rate") & isnotnull("ts_utc_corrected")
    latest_donor = F.max(
        when(is_donor, struct("ts_utc_corrected", ROW_ORDER, "fx_rate_clean"))
    ).alias("offer")
    dated_df = foreign_df.withColumn("day", utc_date("ts_utc_corrected"))

    prior_days_window = (
        Window.partitionBy("currency_clean")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = (
        dated_df.groupBy(*_CURRENCY_DAY_KEY)
        .agg(latest_donor)
        .select(
            *_CURRENCY_DAY_KEY, F.max("offer").over(prior_days_window).alias("carried")
        )
    )

    intraday_window = Window.partitionBy(*_CURRENCY_DAY_KEY).orderBy("ts_utc_corrected")
    per_second_df = (
        dated_df.groupBy(*_CURRENCY_DAY_KEY, "ts_utc_corrected")
        .agg(latest_donor, count_if(~col("has_rate")).alias("n_rows"))
        .withColumn("offer", F.max("offer").over(intraday_window))
        .filter("n_rows > 0")
    )
    return join_null_safe(per_second_df, daily_df, _CURRENCY_DAY_KEY).select(
        *_CURRENCY_TIME_KEY, "n_rows", coalesce("offer", "carried").alias("donor")
    )
