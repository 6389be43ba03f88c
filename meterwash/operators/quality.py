"""Data quality checks on clean records. Failures are reported as rows and never raise an exception."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    typeof,
    when,
    xxhash64,
)

from meterwash.functions import pii
from meterwash.functions.text import holds, matches_fully, replace_chars
from meterwash.functions.vocabulary import CANONICAL_PATTERNS
from meterwash.operators.cleaner import Cleaner
from meterwash.operators.joins import join_skew_aware
from meterwash.operators.reshape import unpivot
from meterwash.operators.standardize import Rule
from meterwash.schema import (
    CLEAN_COLUMNS,
    CLEAN_TYPES,
    ROW_LOCAL_COLUMNS,
    ROW_ORDER,
    USAGE_GROUP,
)
from meterwash.sources.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A single-column check. The pass rate must strictly exceed ``min_share``; if it is None, all rows must pass."""

    column: str
    test: Callable[[Column], Column]
    min_share: float | None = None

    def row_passes(self) -> Column:
        """Return whether a row passes the check; never null."""
        return self.test(col(self.column))

    def observed(self, n_passing: Column, n_rows: Column) -> Column:
        """Return the pass rate, or the number of failing rows if ``min_share`` is None."""
        return (
            (n_rows - n_passing).cast("double")
            if self.min_share is None
            else try_divide(n_passing, n_rows)
        )

    def passed(self, n_passing: Column, n_rows: Column) -> Column:
        """Return whether the table passes. On an empty table, rate checks fail and count checks pass."""
        observed = self.observed(n_passing, n_rows)
        return (
            observed == 0
            if self.min_share is None
            else coalesce(observed > self.min_share, lit(False))
        )


CHECKS = {
    "account_not_null": Check("account_clean", isnotnull),
    "sku_not_null": Check("sku_clean", isnotnull),
    "ts_present": Check("ts_utc_corrected", isnotnull, min_share=0.95),
    "usage_present": Check("usage_seconds", isnotnull, min_share=0.95),
    "cost_present": Check("cost_clean", isnotnull, min_share=0.95),
    "region_slug": Check(
        "region_clean",
        lambda region: matches_fully(region, CANONICAL_PATTERNS["region"]),
        min_share=0.8,
    ),
    "sla_boolean": Check(
        "sla_event_clean", lambda flag: (typeof(flag) == "boolean") & flag.isNotNull()
    ),
    # The email mask itself contains an @, so no_pii fails on any row where an email address was masked.
    "no_pii": Check("ticket_text_masked", lambda text: ~pii.contains_pii(text)),
    "no_pii_outside_masks": Check(
        "ticket_text_masked",
        lambda text: ~pii.contains_pii(pii.strip_email_masks(text)),
    ),
}
COMPLETENESS_CHECKS = (
    "account_not_null",
    "sku_not_null",
    "ts_present",
    "usage_present",
    "cost_present",
)
QUARANTINE_CHECKS = (*COMPLETENESS_CHECKS, "region_slug", "no_pii_outside_masks")


def quality_report(
    clean_df: DataFrame,
    checks: Mapping[str, Check] = CHECKS,
    digest_of: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Report ``observed``, ``threshold`` and ``passed`` for each check and for ``unique_rows`` in a single pass.

    See :func:`count_duplicates` for ``digest_of``.
    """
    conditions = {name: check.row_passes() for name, check in checks.items()}
    totals = count_duplicates(clean_df, CLEAN_COLUMNS, conditions, digest_of)
    n_rows = col("n_rows")
    n_duplicates = col("n_rows") - col("n_distinct")
    results = {
        name: {
            "observed": check.observed(col(name), n_rows),
            "threshold": lit(check.min_share or 0.0),
            "passed": check.passed(col(name), n_rows),
        }
        for name, check in checks.items()
    }
    results["unique_rows"] = {
        "observed": n_duplicates.cast("double"),
        "threshold": lit(0.0),
        "passed": n_duplicates == 0,
    }
    return unpivot(totals, "check_name", results)


def clean_and_report(records: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Clean loaded ``records`` and return their :func:`quality_report`, for when the clean table is not persisted.

    Each record is checked and hashed alongside its cleaning rules, so the deduplication shuffle
    carries the check results and the hash instead of most of the columns.
    """
    extra_rules = {
        f"_{name}": Rule(check.test, check.column) for name, check in CHECKS.items()
    }
    extra_rules["_cells_hash"] = Rule(_hash_with_nulls, *ROW_LOCAL_COLUMNS)
    clean_df = replace(cleaner, rules={**cleaner.rules, **extra_rules}).clean(
        records, also=list(extra_rules)
    )
    precomputed_checks = {
        name: replace(check, column=f"_{name}", test=holds)
        for name, check in CHECKS.items()
    }
    # These columns are shuffled anyway. Including them limits hash collisions to records with the same group and usage.
    digest_of = (
        "_cells_hash",
        *USAGE_GROUP,
        "usage_seconds",
        "anomaly_flag",
        "duplicate_flag",
    )
    return quality_report(clean_df, precomputed_checks, digest_of)


def count_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    conditions: Mapping[str, Column] | None = None,
    digest_of: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row of exact counts over ``columns``: ``n_rows``, ``n_distinct`` and ``n_repeated`` values.

    To avoid shuffling wide rows, their 128-bit digests are shuffled instead. Only rows with a duplicate
    digest are then re-read and compared column by column.
    ``conditions`` are predicates to count in the same pass. ``digest_of`` names narrower columns to hash;
    rows that are equal in ``columns`` must also be equal in those.
    """
    conditions = conditions or {}
    hash_parts = (
        _hash_with_nulls(*(digest_of or columns), seed=seed).alias(seed)
        for seed in "ab"
    )
    hashed_df = df.withColumn("_hash", struct(*hash_parts))
    sums = [F.sum(name).alias(name) for name in ("n_rows", *conditions)]
    counts = materialize(
        hashed_df.groupBy("_hash")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
        .groupBy(when(col("n_rows") > 1, col("_hash")).alias("_hash"))
        .agg(*sums)
    )
    duplicate_hashes = counts.filter(isnotnull("_hash")).select("_hash", "n_rows")

    subtotals = counts.withColumns(
        {"n_distinct": when(isnull("_hash"), col("n_rows")), "n_repeated": lit(0)}
    )
    if not duplicate_hashes.isEmpty():
        grouped = join_skew_aware(
            hashed_df, duplicate_hashes, ["_hash"], "semi", row_counts=duplicate_hashes
        ).groupBy(*columns)
        exact_counts = grouped.agg(
            lit(1).alias("n_distinct"), (count("*") > 1).cast("int").alias("n_repeated")
        )
        subtotals = subtotals.unionByName(
            exact_counts.select("n_distinct", "n_repeated"), allowMissingColumns=True
        )
    metric_names = ("n_rows", "n_distinct", "n_repeated", *conditions)
    return subtotals.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_names)
    )


def _hash_with_nulls(*cells: Column | str, seed: str = "") -> Column:
    """Hash the values together with their null indicators, because Spark's hash skips nulls."""
    return xxhash64(lit(seed), *cells, *map(isnull, cells))


def check_unique(df: DataFrame, columns: Sequence[str], subject: str) -> DataFrame:
    """Check that rows are unique on ``columns``, using null-safe equality."""
    counts = count_duplicates(df, columns)
    return counts.select(
        lit(subject).alias("subject"),
        "*",
        (col("n_rows") == col("n_distinct")).alias("passed"),
    )


def check_completeness(clean_df: DataFrame, by: str) -> DataFrame:
    """Run the completeness checks for each value of the column ``by``, to identify which feed fails them."""
    checks = {name: CHECKS[name] for name in COMPLETENESS_CHECKS}
    n_rows = col("n_rows")
    counts = clean_df.groupBy(by).agg(
        count("*").alias("n_rows"),
        *(count_if(check.row_passes()).alias(name) for name, check in checks.items()),
    )
    results = {
        check.column: {
            "n_rows": n_rows,
            "n_present": col(name),
            "present_share": col(name) / n_rows,
            "passed": check.passed(col(name), n_rows),
        }
        for name, check in checks.items()
    }
    return unpivot(counts, "column_name", results, keep=[by])


def check_patterns(
    records: DataFrame, patterns: Mapping[str, str] = CANONICAL_PATTERNS
) -> DataFrame:
    """Count the values that match the pattern, for each raw column in ``patterns`` and its ``_clean`` counterpart."""
    metrics = [
        struct(
            count("*").alias("n_rows"),
            count(f"{name}_clean").alias("n_filled"),
            count_if(matches_fully(col(name), pattern)).alias("n_raw_match"),
            count_if(matches_fully(col(f"{name}_clean"), pattern)).alias(
                "n_clean_match"
            ),
        ).alias(name)
        for name, pattern in patterns.items()
    ]
    counts = (
        records.agg(*metrics)
        .unpivot([], list(patterns), "column_name", "counts")
        .select("column_name", "counts.*")
    )
    return counts.withColumn("match_share", try_divide("n_clean_match", "n_rows"))


def check_column_types(
    df: DataFrame, expected: Mapping[str, str] = CLEAN_TYPES
) -> DataFrame:
    """Check that each column has its expected type and that boolean columns contain no nulls."""
    actual = dict(df.dtypes)
    null_counts = df.agg(
        *(
            count_if(isnull(name) if name in actual else lit(True)).alias(name)
            for name in expected
        )
    )
    results = {
        name: {
            "expected_type": lit(dtype),
            "actual_type": lit(actual.get(name, "absent")),
            "n_null": col(name),
        }
        for name, dtype in expected.items()
    }
    no_null_booleans = (col("expected_type") != "boolean") | (col("n_null") == 0)
    passed = (col("actual_type") == col("expected_type")) & no_null_booleans
    return unpivot(null_counts, "column_name", results).withColumn("passed", passed)


def find_unmasked_pii(clean_df: DataFrame) -> DataFrame:
    """Find records whose masked text may still contain an email or phone number. The output omits the text."""
    text = pii.strip_email_masks(col("ticket_text_masked"))
    return clean_df.filter(pii.contains_pii(text)).select(
        ROW_ORDER,
        "ticket_id_clean",
        (octet_length(text) - octet_length(replace_chars(text, "@", ""))).alias(
            "n_at_signs"
        ),
        regexp_count(text, lit(pii.LONG_NUMBER_PATTERN)).alias("n_digit_runs"),
    )


def with_failed_checks(
    clean_df: DataFrame, check_names: Sequence[str] = QUARANTINE_CHECKS
) -> DataFrame:
    """Add ``reasons``, the record's failed checks in alphabetical order, and their count ``n_reasons``."""
    failure_flags = {name: ~CHECKS[name].row_passes() for name in sorted(check_names)}
    return clean_df.withColumns(
        {
            "reasons": concat_ws(
                ",", *(when(failed, name) for name, failed in failure_flags.items())
            ),
            "n_reasons": sum(failed.cast("int") for failed in failure_flags.values()),
        }
    )
