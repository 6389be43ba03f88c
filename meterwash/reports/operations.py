"""Operational reports on idle resources, usage spikes, tag compliance, clock skew, incidents and support cases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
    when,
)

from meterwash.functions.amounts import sum_amount
from meterwash.functions.timestamps import (
    is_large_skew,
    utc_date,
    truncate_to_utc_month,
)
from meterwash.functions.vocabulary import UNKNOWN, UNTAGGED
from meterwash.operators.components import connected_components, relabel
from meterwash.operators.joins import join_null_safe, join_skew_aware
from meterwash.operators.ordering import compute_exact_medians
from meterwash.operators.reshape import unpivot
from meterwash.schema import ROW_ORDER
from meterwash.sources.scratch import materialize


def idle_resources(clean_df: DataFrame) -> DataFrame:
    """Return the resources billed while idle, with their idle record count, idle cost and last active timestamp."""
    is_idle = col("is_idle_resource")
    return (
        clean_df.filter(
            "resource_id_clean IS NOT NULL AND resource_id_valid AND usage_seconds IS NOT NULL"
        )
        .groupBy("resource_id_clean")
        .agg(
            count("*").alias("n_measured"),
            count_if(is_idle).alias("n_idle"),
            bool_and(is_idle).alias("always_idle"),
            sum_amount("cost_inr", where=is_idle).alias("idle_inr"),
            F.max(when(~is_idle, col("ts_utc_corrected"))).alias("last_active_ts"),
        )
        .filter("n_idle > 0")
    )


def top_usage_spikes(scored_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` anomalies by cost for each account. Requires ``mean_usage`` and ``usage_zscore``."""
    detail_columns = (
        ROW_ORDER,
        "sku_clean",
        "ts_utc_corrected",
        "usage_seconds",
        "mean_usage",
        "usage_zscore",
        "cost_inr",
    )
    anomalies_df = materialize(
        scored_df.filter("anomaly_flag").select("account_clean", *detail_columns)
    )
    cost_window = Window.partitionBy("account_clean").orderBy(
        desc_nulls_last("cost_inr"), ROW_ORDER
    )
    # Count separately: a window count would stop Spark from applying the per-account limit before the shuffle.
    counts_df = anomalies_df.groupBy("account_clean").agg(
        count("*").alias("n_anomalies")
    )
    return (
        anomalies_df.withColumn("spike_rank", row_number().over(cost_window))
        .filter(col("spike_rank") <= top_n)
        .join(counts_df, "account_clean")
        .select("account_clean", "spike_rank", *detail_columns, "n_anomalies")
    )


def tag_compliance(clean_df: DataFrame) -> DataFrame:
    """Summarize owner and environment tag compliance per account, and count resources with multiple owners."""
    owner = when(col("tag_owner_clean") != UNTAGGED, col("tag_owner_clean"))
    resource_id = when(col("resource_id_valid"), col("resource_id_clean"))
    is_compliant = owner.isNotNull() & ~col("tag_env_clean").isin(UNTAGGED, UNKNOWN)
    resources_df = clean_df.groupBy("account_clean", resource_id.alias("resource")).agg(
        count("*").alias("n_rows"),
        count_if(is_compliant).alias("n_compliant"),
        sum_amount("cost_inr", where=~is_compliant).alias("noncompliant_inr"),
        (F.min(owner) != F.max(owner)).alias("disputed"),
    )
    return resources_df.groupBy("account_clean").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_compliant").alias("n_compliant"),
        (F.sum("n_compliant") / F.sum("n_rows")).alias("compliant_share"),
        sum_amount("noncompliant_inr").alias("noncompliant_inr"),
        count("resource").alias("n_resources"),
        count_if(isnotnull("resource") & col("disputed")).alias("n_disputed"),
    )


def clock_skew_by_region(df: DataFrame) -> DataFrame:
    """Summarize clock skew per region, counting the records that skew correction moves to another day or month."""
    region_column = "region_clean"
    skew_column = "log_skew_seconds_clean"
    skew_counts_df = materialize(
        df.groupBy(region_column, skew_column).agg(
            count("*").alias("n_rows"),
            count_if(utc_date("ts_utc") != utc_date("ts_utc_corrected")).alias(
                "n_day_moved"
            ),
            count_if(
                truncate_to_utc_month("ts_utc")
                != truncate_to_utc_month("ts_utc_corrected")
            ).alias("n_month_moved"),
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    totals_df = skew_counts_df.groupBy(region_column).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_day_moved", "n_month_moved")
        ),
        count_rows_where(isnotnull(skew_column)).alias("n_measured"),
        count_rows_where(is_large_skew(col(skew_column))).alias("n_large"),
    )
    medians_df = compute_exact_medians(
        skew_counts_df, [region_column], skew_column, "n_rows"
    ).withColumnRenamed("median", "median_skew")
    return join_null_safe(totals_df, medians_df, [region_column], "left").select(
        region_column,
        "n_rows",
        "n_measured",
        "n_large",
        "median_skew",
        "n_day_moved",
        "n_month_moved",
    )


def incident_impact(clean_df: DataFrame) -> DataFrame:
    """Summarize each incident's affected accounts and tickets, time range, total cost and cost under SLA breach."""
    is_sla_breach = col("sla_event_clean")
    return (
        clean_df.filter(isnotnull("incident_id_clean"))
        .groupBy("incident_id_clean")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_sla_breach).alias("n_sla_events"),
            count_distinct("account_clean").alias("n_accounts"),
            count_distinct("ticket_id_clean").alias("n_tickets"),
            F.min("ts_utc_corrected").alias("first_ts"),
            F.max("ts_utc_corrected").alias("last_ts"),
            sum_amount("cost_inr").alias("inr_total"),
            sum_amount("cost_inr", where=is_sla_breach).alias("sla_inr"),
        )
    )


def support_cases(clean_df: DataFrame) -> DataFrame:
    """Assign each ticket and incident to a case: a connected component of the IDs that share records.

    ``case_id`` is the row order of the case's earliest record, and ``case_inr`` counts each record's cost once.
    """
    ticket_id = col("ticket_id_clean")
    incident_id = col("incident_id_clean")
    edges_df = materialize(
        clean_df.filter(ticket_id.isNotNull() | incident_id.isNotNull())
        .groupBy(ticket_id, incident_id)
        .agg(
            F.min(ROW_ORDER).alias("first_row_order"),
            sum_amount("cost_inr").alias("inr"),
        )
    )
    components = connected_components(
        edges_df.select(
            _build_node_id(lit("ticket"), ticket_id),
            _build_node_id(lit("incident"), incident_id),
        )
    )

    # When a record has both IDs, attribute its cost to the ticket only to avoid double counting.
    member_exprs = {
        "ticket": {"member_id": ticket_id, "inr": col("inr")},
        "incident": {
            "member_id": incident_id,
            "inr": when(ticket_id.isNull(), col("inr")),
        },
    }
    members_df = (
        unpivot(edges_df, "kind", member_exprs, keep=["first_row_order"])
        .filter(isnotnull("member_id"))
        .groupBy("kind", "member_id")
        .agg(
            F.min("first_row_order").alias("first_row_order"),
            sum_amount("inr").alias("inr"),
        )
        .withColumn("case", _build_node_id(col("kind"), col("member_id")))
    )
    members_df = materialize(relabel(members_df, "case", components))
    cases_df = materialize(
        members_df.groupBy("case").agg(
            count("*").alias("n_rows"),
            F.min("first_row_order").alias("case_id"),
            count_if(col("kind") == "ticket").alias("n_tickets"),
            count_if(col("kind") == "incident").alias("n_incidents"),
            sum_amount("inr").alias("case_inr"),
        )
    )
    return join_skew_aware(members_df, cases_df, ["case"], row_counts=cases_df).select(
        "kind", "member_id", "case_id", "n_tickets", "n_incidents", "case_inr"
    )


def _build_node_id(kind: Column, member_id: Column) -> Column:
    return concat(kind, lit(":"), member_id)
