"""Audit reports on the values that cleaning changed, dropped or failed to parse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    regexp_replace,
    struct,
    when,
)

from meterwash.functions import vocabulary as words
from meterwash.functions.amounts import sum_amount
from meterwash.functions.labels import upper_key
from meterwash.functions.text import all_not_null, first_matching_case, holds, present
from meterwash.operators import profile
from meterwash.operators.anomalies import flag_anomalies_from_moments, usage_moments
from meterwash.operators.cleaner import Cleaner
from meterwash.operators.duplicates import AMOUNT_COLUMNS, find_duplicate_keys
from meterwash.operators.joins import join_skew_aware
from meterwash.operators.reshape import unpivot
from meterwash.operators.standardize import get_raw_input_columns
from meterwash.schema import DUPLICATE_KEY, MONEY_TOTAL_TYPE, ROW_ORDER, TEXT_COLUMNS
from meterwash.sources.scratch import materialize

# Maps each raw text column that cleaning rewrites to its clean column.
REWRITTEN_COLUMNS = {
    "account": "account_clean",
    "sku": "sku_clean",
    "currency": "currency_clean",
    "region": "region_clean",
    "free_tier_flag": "free_tier_clean",
    "tag_owner": "tag_owner_clean",
    "tag_env": "tag_env_clean",
    "resource_id": "resource_id_clean",
    "ticket_id": "ticket_id_clean",
    "ticket_text": "ticket_text_masked",
    "incident_id": "incident_id_clean",
    "price_version": "price_version_clean",
    "pricing_type": "pricing_type_clean",
    "department": "department_clean",
    "project": "project_clean",
}

# Maps each raw text column that is parsed as a timestamp or number to its typed column.
PARSED_COLUMNS = {
    "ts": "ts_utc",
    "usage": "usage_seconds",
    "cost": "cost_clean",
    "fx_rate": "fx_rate_clean",
    "log_skew_seconds": "log_skew_seconds_clean",
}

# Row-level flags counted in the run metrics.
COUNTED_FLAGS = (
    "ts_parse_failed",
    "is_idle_resource",
    "resource_id_valid",
    "cost_allocation_valid",
    "sla_event_clean",
    "large_skew",
)

# Uppercase placeholders for a missing value, which need no mapping rule.
_NULL_PLACEHOLDERS = ("N/A", "NA")


def compute_run_metrics(raw_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count the raw records that each cleaning step parsed, nulled or flagged, including duplicates."""
    standardized_df = cleaner.standardize(
        raw_df, [*DUPLICATE_KEY, "usage_seconds", *COUNTED_FLAGS]
    )
    scored_df = flag_anomalies_from_moments(
        standardized_df, materialize(usage_moments(cleaner.usage(raw_df)))
    )
    count_exprs = {
        "ts_parsed": count("ts_utc"),
        "usage_null": count_if(isnull("usage_seconds")),
        "duplicate_flag": count("*") - count_distinct(struct(*DUPLICATE_KEY)),
        **{name: count_if(name) for name in (*COUNTED_FLAGS, "anomaly_flag")},
    }
    return profile.flag_summary(scored_df, count_exprs)


def change_audit(df: DataFrame) -> DataFrame:
    """Count unchanged, changed, nulled and filled values per text column.

    Requires both the raw and clean columns in :data:`REWRITTEN_COLUMNS`.
    """
    count_exprs = [
        struct(
            count(raw).alias("raw"),
            count(clean).alias("clean"),
            count_if(col(raw) == col(clean)).alias("same"),
            count_if(col(raw) != col(clean)).alias("changed"),
        ).alias(raw)
        for raw, clean in REWRITTEN_COLUMNS.items()
    ]
    counts_df = df.agg(count("*").alias("n_rows"), *count_exprs).unpivot(
        "n_rows", list(REWRITTEN_COLUMNS), "column_name", "n"
    )
    return counts_df.selectExpr(
        "column_name",
        "n.same AS n_same",
        "n.changed AS n_changed",
        "n.raw - n.same - n.changed AS n_emptied",
        "n.clean - n.same - n.changed AS n_labelled",
        "n_rows - n.raw - n.clean + n.same + n.changed AS n_both_null",
    )


def unmapped_values(raw_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return the raw values not recognized by the cleaner's catalog or the built-in rules, with row counts."""
    unit_aliases = [
        alias for aliases in words.UNIT_ALIASES_BY_SECONDS.values() for alias in aliases
    ]
    checks = {
        "sku": ("in_catalog", lambda found: ~found),
        "region": ("region_clean", lambda slug: ~slug.isin(*words.REGION_ALIASES)),
        "unit": (
            "unit",
            lambda unit: ~upper_key(unit).isin(*map(str.upper, unit_aliases)),
        ),
        "currency": (
            "currency_clean",
            lambda code: ~code.isin(words.BASE_CURRENCY, *words.CONVERTED_CURRENCIES),
        ),
        "tag_env": ("tag_env_clean", lambda label: label == words.UNKNOWN),
        "pricing_type": ("pricing_type_clean", lambda label: label == words.UNKNOWN),
        "department": ("department_clean", lambda label: label == words.UNALLOCATED),
        "project": ("project_clean", lambda label: label == words.UNALLOCATED),
    }
    standardized_df = cleaner.standardize(
        raw_df, [*checks, *(result for result, _ in checks.values())]
    )
    value_exprs = {
        raw: {"cell": when(is_unmapped(col(result)), col(raw))}
        for raw, (result, is_unmapped) in checks.items()
    }
    return (
        unpivot(standardized_df, "column_name", value_exprs, keep=[ROW_ORDER])
        .withColumn("spelling", upper_key(col("cell")))
        .filter(isnotnull("cell") & ~col("spelling").isin(*_NULL_PLACEHOLDERS))
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("n_rows"), F.min(ROW_ORDER).alias("first_row_order"))
    )


def value_shapes(df: DataFrame) -> DataFrame:
    """Profile the format patterns of raw timestamps and numbers, counting parse failures per pattern.

    In ``shape``, ``9`` represents a run of digits and ``a`` a run of letters, so a new format from
    a provider appears as a single row. Requires both the raw and typed columns in :data:`PARSED_COLUMNS`.
    """
    value_exprs = {
        raw: {"cell": col(raw), "unreadable": isnull(parsed)}
        for raw, parsed in PARSED_COLUMNS.items()
    }
    format_pattern = regexp_replace(
        regexp_replace(present(col("cell"), label=""), "[0-9]+", "9"), r"\p{L}+", "a"
    )
    return (
        unpivot(df, "column_name", value_exprs, keep=[ROW_ORDER])
        .filter(isnotnull("cell"))
        .groupBy("column_name", format_pattern.alias("shape"))
        .agg(
            count("*").alias("n_rows"),
            count_if("unreadable").alias("n_unreadable"),
            F.min(ROW_ORDER).alias("first_row_order"),
        )
    )


def rule_change_impact(
    raw_df: DataFrame, current: Cleaner, proposed: Cleaner, columns: Sequence[str]
) -> DataFrame:
    """Report the rows and INR cost affected by the proposed rules or lookup tables, per column and value change.

    Rows and costs are taken from the clean table produced by ``current``.
    """
    input_columns = get_raw_input_columns(columns, proposed.rules)
    deduplicated_df = current.kept(
        raw_df, list(dict.fromkeys([*input_columns, *columns, "cost_inr"]))
    )
    before_df = deduplicated_df.select(
        ROW_ORDER,
        *input_columns,
        struct(*columns).alias("before"),
        col("cost_inr").alias("current_inr"),
    )
    comparison_df = proposed.standardize(before_df, ["before", "current_inr", *columns])

    change_exprs = {
        name: {
            "value_before": col(f"before.{name}").cast("string"),
            "value_after": col(name).cast("string"),
        }
        for name in columns
    }
    return (
        unpivot(comparison_df, "column_name", change_exprs, keep=["current_inr"])
        .filter("NOT value_before <=> value_after")
        .groupBy("column_name", "value_before", "value_after")
        .agg(count("*").alias("n_rows"), sum_amount("current_inr").alias("inr_total"))
    )


def duplicate_conflicts(raw_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Classify the records of each duplicate key and report the cost dropped by deduplication.

    ``kind`` is ``missing_key``, ``identical``, ``respelled`` (same amounts) or ``conflict``.
    Duplicate keys are found from the key columns first, so only the few matching records are compared in full.
    """
    duplicate_keys_df = find_duplicate_keys(cleaner.standardize(raw_df, DUPLICATE_KEY))
    keyed_df = cleaner.standardize(raw_df, [*TEXT_COLUMNS, *DUPLICATE_KEY])
    duplicates_df = join_skew_aware(
        keyed_df,
        duplicate_keys_df,
        DUPLICATE_KEY,
        "inner",
        row_counts=duplicate_keys_df,
    )
    duplicates_df = cleaner.standardize(
        duplicates_df, [*duplicates_df.columns, *AMOUNT_COLUMNS, "cost_inr"]
    )

    raw_values = struct(*TEXT_COLUMNS)
    amounts = struct(*AMOUNT_COLUMNS)
    kind_conditions = {
        "missing_key": ~all_not_null(*DUPLICATE_KEY),
        "identical": F.min(raw_values) == F.max(raw_values),
        "respelled": F.min(amounts) == F.max(amounts),
    }
    return duplicates_df.groupBy(
        "first_row_order", "account_clean", "ts_utc", "sku_clean", "n_rows"
    ).agg(
        first_matching_case(kind_conditions, default="conflict").alias("kind"),
        sum_amount("cost_inr", where=col(ROW_ORDER) != col("first_row_order")).alias(
            "dropped_inr"
        ),
    )


def reconcile_totals(raw_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Compute control totals per currency for the rows and cost read, dropped as duplicates, and retained."""
    input_totals = cleaner.standardize(
        raw_df, ["currency_clean", "cost_clean"]
    ).groupBy("currency_clean")
    input_totals = input_totals.agg(
        count("*").alias("n_read"), sum_amount("cost_clean").alias("cost_read")
    )
    output_totals = cleaner.kept(
        raw_df, ["currency_clean", "cost", "cost_clean"]
    ).groupBy("currency_clean")
    output_totals = output_totals.agg(
        count("*").alias("n_kept"),
        count_if(isnotnull("cost") & isnull("cost_clean")).alias("n_unreadable"),
        sum_amount("cost_clean").alias("cost_kept"),
    )
    return (
        input_totals.join(output_totals, "currency_clean", "left")
        .fillna(0)
        .select(
            "currency_clean",
            "n_read",
            (col("n_read") - col("n_kept")).alias("n_dropped"),
            "n_kept",
            "n_unreadable",
            "cost_read",
            (col("cost_read") - col("cost_kept"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("cost_dropped"),
            "cost_kept",
        )
    )


def fx_conversion_audit(clean_df: DataFrame) -> DataFrame:
    """Summarize cost per currency by FX outcome, such as converted, passed through or missing a rate."""
    currency = col("currency_clean")
    rate = col("fx_rate_clean")
    outcome_conditions = {
        "no_cost": isnull("cost_clean"),
        "native": currency == words.BASE_CURRENCY,
        "unsupported": ~currency.isin(*words.CONVERTED_CURRENCIES),
        "no_rate": rate.isNull(),
        "zero_rate": rate == 0,
        "negative_rate": rate < 0,
    }
    return clean_df.groupBy(
        currency,
        first_matching_case(outcome_conditions, default="converted").alias("outcome"),
    ).agg(
        count("*").alias("n_rows"),
        sum_amount("cost_clean").alias("cost_total"),
        sum_amount("cost_inr").alias("inr_total"),
    )


def org_master_gaps(df: DataFrame) -> DataFrame:
    """Break down unallocated cost by allocation key and status: ``missing``, ``unlisted`` or ``valid_unmapped``.

    Requires ``cost_inr`` and the ``_key`` and ``_clean`` columns for department and project.
    """
    allocation_exprs = {}
    for name, valid_keys in words.UNMAPPED_ORG_KEYS.items():
        key = col(f"{name}_key")
        has_key = holds(~key.isin(*_NULL_PLACEHOLDERS, words.UNKNOWN))
        allocation_exprs[name] = {
            "allocation_key": when(has_key, key),
            "status": first_matching_case(
                {"missing": ~has_key, "valid_unmapped": key.isin(*valid_keys)},
                default="unlisted",
            ),
            "unallocated": col(f"{name}_clean") == words.UNALLOCATED,
        }
    return (
        unpivot(df, "column_name", allocation_exprs, keep=["cost_inr"])
        .filter("unallocated")
        .groupBy("column_name", "allocation_key", "status")
        .agg(count("*").alias("n_rows"), sum_amount("cost_inr").alias("inr_total"))
    )
