"""Lookups against manually maintained tables: the product catalog and site-specific aliases."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    levenshtein,
    lit,
    max_by,
    struct,
)

from meterwash.functions.identifiers import normalize_code
from meterwash.operators.joins import broadcast_if_small, can_broadcast, join_skew_aware
from meterwash.operators.standardize import RULES, Rules, derive_columns
from meterwash.sources.scratch import materialize


@dataclass(frozen=True)
class SiteTables:
    """Site-specific lookup tables that extend the built-in mappings and take precedence on conflict.

    The alias tables have the columns ``alias`` (unique) and ``canonical``; the unit table has
    ``unit`` (unique) and ``seconds``.
    """

    region_aliases: DataFrame | None = None
    department_aliases: DataFrame | None = None
    project_aliases: DataFrame | None = None
    unit_factors: DataFrame | None = None

    def entries(self) -> dict[str, DataFrame]:
        """Map each overridden column to its lookup table, with the columns ``_key`` and ``_value``."""
        tables = {
            "region_clean": (self.region_aliases, "alias", "canonical"),
            "department_clean": (self.department_aliases, "alias", "canonical"),
            "project_clean": (self.project_aliases, "alias", "canonical"),
            "unit_seconds": (self.unit_factors, "unit", "seconds"),
        }
        return {
            column: table.select(key_col, value_col).toDF("_key", "_value")
            for column, (table, key_col, value_col) in tables.items()
            if table is not None
        }


def resolve_sku(
    records: DataFrame, catalog: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add ``sku_clean`` and ``in_catalog`` using a catalog of ``entry_no``, ``canonical`` and ``variants``.

    If several entries list the same variant, the latest is used. Unmatched codes fall back to ``sku_key``.
    """
    use_broadcast = can_broadcast(catalog)
    variants = (catalog.coalesce(1) if use_broadcast else catalog).select(
        "*", explode("variants").alias("variant")
    )
    lookup_df = variants.groupBy(normalize_code(col("variant")).alias("_key")).agg(
        max_by("canonical", "entry_no").alias("_value")
    )
    joined_df = _join_lookup(
        derive_columns(records, ["sku_key"], rules), "sku_key", lookup_df, use_broadcast
    )
    resolved_cols = {
        "sku_clean": coalesce("_value", "sku_key"),
        "in_catalog": isnotnull("_value"),
    }
    return joined_df.withColumns(resolved_cols).drop("sku_key", "_value")


def apply_site_tables(
    records: DataFrame,
    site: SiteTables,
    columns: Collection[str] | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Add the columns that ``site`` has lookup tables for, restricted to ``columns`` if given.

    ``n_matched`` counts how many of a record's keys were found in these tables.
    """
    records = records.withColumn("n_matched", lit(0))
    for column, lookup_df in site.entries().items():
        if columns is not None and column not in columns:
            continue
        default_rule = rules[column]
        (key,) = default_rule.reads
        joined_df = _join_lookup(
            derive_columns(records, [key], rules),
            key,
            lookup_df,
            can_broadcast(lookup_df),
        )
        overrides = {
            column: coalesce("_value", column),
            "n_matched": col("n_matched") + isnotnull("_value").cast("int"),
        }
        records = (
            joined_df.withColumn(column, default_rule.column)
            .withColumns(overrides)
            .drop(key, "_value")
        )
    return records


def _join_lookup(
    records: DataFrame, join_key: str, lookup_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    lookup_df = lookup_df.filter(isnotnull("_key")).withColumnRenamed("_key", join_key)
    if use_broadcast:
        return records.join(broadcast(lookup_df), join_key, "left")
    if records.isStreaming:
        return records.join(lookup_df, join_key, "left")
    return join_skew_aware(records, materialize(lookup_df), [join_key])


def suggest_sku_matches(
    resolved_df: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest canonical name by edit distance for each code that :func:`resolve_sku` left unmatched.

    To avoid a cross join, each name is split into ``max_distance + 1`` segments. At most ``max_distance``
    edits leave at least one segment intact and shift it by at most ``max_distance`` positions (Li et al.,
    Pass-Join, 2011). An equi-join on segments therefore finds every name within the distance threshold.
    """
    unmatched_codes = resolved_df.filter(
        "sku_clean IS NOT NULL AND NOT in_catalog"
    ).groupBy("sku_clean")
    unmatched_codes = materialize(unmatched_codes.agg(count("*").alias("n_rows")))
    segment_index = materialize(
        _build_name_segment_index(catalog.select("canonical").distinct(), max_distance)
    )

    segment_bounds = segment_index.select("code_length", "start", "size").distinct()
    candidates = (
        unmatched_codes.withColumn("code_length", F.length("sku_clean"))
        .join(
            (
                broadcast(segment_bounds)
                if can_broadcast(segment_index)
                else segment_bounds
            ),
            "code_length",
        )
        .withColumn("piece", col("sku_clean").substr(col("start"), col("size")))
        .join(
            broadcast_if_small(segment_index), ["code_length", "start", "size", "piece"]
        )
        .select(
            "sku_clean",
            "canonical",
            levenshtein("sku_clean", "canonical").alias("distance"),
        )
        .filter(col("distance") <= max_distance)
    )
    best_matches = (
        candidates.groupBy("sku_clean", "distance")
        .agg(
            F.min("canonical").alias("suggestion"),
            count_distinct("canonical").cast("int").alias("n_tied"),
        )
        .groupBy("sku_clean")
        .agg(F.min(struct("distance", "suggestion", "n_tied")).alias("best"))
    )
    return unmatched_codes.join(best_matches, "sku_clean", "left").select(
        "sku_clean",
        "n_rows",
        "best.suggestion",
        "best.distance",
        coalesce("best.n_tied", lit(0)).alias("n_tied"),
    )


def _build_name_segment_index(names: DataFrame, max_distance: int) -> DataFrame:
    """Index each name's segments by every code length and start position possible within ``max_distance`` edits."""
    n_segments = max_distance + 1
    length = F.length("canonical")
    segment_no = col("piece_no")
    begin, end = (
        floor(length * i / n_segments).cast("int") for i in (segment_no, segment_no + 1)
    )
    offsets = lit(list(range(-max_distance, max_distance + 1)))
    length_diff = col("growth")
    shift = col("shift")
    return (
        names.withColumn("piece_no", explode(lit(list(range(n_segments)))))
        .withColumn("growth", explode(offsets))
        .withColumn("shift", explode(offsets))
        # Edits before the segment account for its shift; edits after it, for the remaining length difference.
        .filter(
            (F.abs(shift) + F.abs(length_diff - shift) <= max_distance)
            & (begin + shift >= 0)
        )
        .select(
            "canonical",
            (length + length_diff).alias("code_length"),
            (begin + shift + 1).alias("start"),
            (end - begin).alias("size"),
            col("canonical").substr(begin + 1, end - begin).alias("piece"),
        )
    )
