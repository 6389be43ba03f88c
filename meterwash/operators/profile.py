"""Exact profiling of any table: shape, nulls, frequencies, flags, samples and previews.

Ties are always broken by value or row order, so results do not depend on partitioning or file layout.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from meterwash.functions.numbers import NUMBER_PATTERN
from meterwash.functions.text import all_not_null, first_matching_case
from meterwash.operators.ordering import get_top_ranked, with_rank
from meterwash.operators.reshape import unpivot
from meterwash.schema import ROW_ORDER, TEXT_COLUMNS

# Raw columns included in the export profile, with the maximum number of values to list (None for no limit).
PROFILE_COLUMN_LIMITS = {
    "account": 20,
    "unit": None,
    "region": None,
    "pricing_type": None,
}


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` and the comma-separated ``column_names``."""
    names = df.columns
    return df.agg(
        F.count("*").alias("n_rows"),
        lit(len(names)).alias("n_columns"),
        lit(",".join(names)).alias("column_names"),
    )


def null_profile(df: DataFrame, top: int | None = None) -> DataFrame:
    """Rank columns by null count, returning ``column_name``, ``n_null``, ``n_rows`` and ``null_rank``."""
    counts = _count_nulls(df, n_rows=F.count("*")).unpivot(
        "n_rows", df.columns, "column_name", "n_null"
    )
    counts = counts.select("column_name", "n_null", "n_rows")
    return get_top_ranked(
        counts, "null_rank", [desc("n_null"), "column_name"], top or len(df.columns)
    )


def value_counts(df: DataFrame, limits: Mapping[str, int | None]) -> DataFrame:
    """Count each non-null ``label`` in the given text columns, ranked by descending frequency.

    ``limits`` maps each column to the number of labels to keep, or None for all. Only columns
    without a limit require a full sort.
    """
    order_by = [desc("n"), "label"]
    ranked_dfs = [
        get_top_ranked(_count_labels(df, [name]), "label_rank", order_by, top)
        for name, top in limits.items()
        if top
    ]
    if unlimited_cols := [name for name, top in limits.items() if top is None]:
        ranked_dfs.append(
            with_rank(
                _count_labels(df, unlimited_cols),
                "label_rank",
                order_by,
                groups=["column_name"],
            )
        )
    return reduce(DataFrame.unionByName, ranked_dfs).withColumn(
        "label_rank", col("label_rank").cast("int")
    )


def export_profile(records: DataFrame) -> DataFrame:
    """Profile a raw export before cleaning: shape, null counts per column and value counts of key columns."""
    text_df = records.select(*TEXT_COLUMNS)
    shape = {"rows": F.count("*"), "columns": lit(len(TEXT_COLUMNS)).cast("bigint")}
    totals = (
        _count_nulls(text_df, **shape)
        .unpivot([], [*shape, *TEXT_COLUMNS], "label", "n")
        .withColumn(
            "column_name", when(col("label").isin(*shape), "shape").otherwise("nulls")
        )
    )
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("n"), "label")
    )
    sections = value_counts(text_df, PROFILE_COLUMN_LIMITS).unionByName(
        totals.withColumn("label_rank", rank)
    )
    return sections.toDF("section", "item", "n", "item_rank")


def infer_types(
    df: DataFrame, by: str, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Infer the narrowest type that fits all values of each text column, grouped by ``by``.

    Spark's schema inference produces one schema across all files. Inferring types per file shows
    where a malformed value has turned a numeric column into a string column.
    """
    value = col("cell")

    def matches_pattern(pattern: str) -> Column:
        return value.rlike(rf"(?i)\A[ \t]*+(?:{pattern})[ \t]*+\z")

    bigint_value = when(matches_pattern("[+-]?[0-9]++"), value.try_cast("bigint"))
    type_conditions = {
        "empty": F.count(value) == 0,
        "bigint": F.count(bigint_value) == F.count(value),
        "double": bool_and(matches_pattern(f"{NUMBER_PATTERN}|[+-]?inf(?:inity)?")),
        "boolean": bool_and(matches_pattern("true|false")),
    }
    unpivoted_df = df.unpivot(by, list(columns), "column_name", "cell")
    return unpivoted_df.groupBy(by, "column_name").agg(
        first_matching_case(type_conditions, default="string").alias("inferred_type"),
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_filled"),
    )


def get_top_pair_counts(
    df: DataFrame, raw_col: str, clean_col: str, top: int = 20
) -> DataFrame:
    """Return the most frequent (raw, clean) value pairs with ``n`` and ``pair_rank``. Nulls are excluded."""
    counts = (
        df.filter(all_not_null(raw_col, clean_col))
        .groupBy(raw_col, clean_col)
        .agg(F.count("*").alias("n"))
    )
    return get_top_ranked(counts, "pair_rank", [desc("n"), raw_col, clean_col], top)


def get_first_distinct_pairs(
    df: DataFrame, raw_col: str, clean_col: str, top: int = 20
) -> DataFrame:
    """Return the first ``top`` distinct (raw, clean) value pairs by row order. Nulls are included."""
    pairs = df.groupBy(
        col(raw_col).alias("raw_value"), col(clean_col).alias("clean_value")
    )
    first_pairs = (
        pairs.agg(F.min(ROW_ORDER).alias("first_row_order"))
        .orderBy("first_row_order")
        .limit(top)
    )
    return first_pairs.select(
        lit(raw_col).alias("column_name"), "first_row_order", "raw_value", "clean_value"
    )


def get_first_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` records by row order."""
    return df.orderBy(ROW_ORDER).limit(n)


def sampling_hash(seed: int) -> Column:
    """Return a deterministic per-record hash, uniform over the 64-bit integers and independent of partitioning."""
    return xxhash64(lit(seed).cast("bigint"), ROW_ORDER)


def sample_rows(df: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Return a uniform random sample of exactly ``n`` records, or all records if there are fewer."""
    return df.orderBy(sampling_hash(seed), ROW_ORDER).limit(n)


def search_text(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the rows where ``column`` contains a match for a case-sensitive regular expression."""
    return df.filter(col(column).rlike(f"(?U){pattern}"))


def flag_summary(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Return ``n_true``, ``n_false`` and ``pct_true`` per flag. Each flag is an aggregate that counts its true rows."""
    totals = df.agg(
        F.count("*").alias("_rows"),
        *(count.alias(name) for name, count in flags.items()),
    )
    n_true, n_rows = col("n_true"), col("_rows")
    return unpivot(
        totals, "flag", {name: {"n_true": col(name)} for name in flags}, keep=["_rows"]
    ).select(
        "flag",
        n_true,
        (n_rows - n_true).alias("n_false"),
        try_divide(100.0 * n_true, n_rows).alias("pct_true"),
    )


def _count_nulls(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    null_counts = {name: count_if(isnull(name)) for name in df.columns}
    return df.agg(
        *(count.alias(name) for name, count in {**extra_aggs, **null_counts}.items())
    )


def _count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot([], list(columns), "column_name", "label").filter(
        isnotnull("label")
    )
    return unpivoted_df.groupBy("column_name", "label").agg(F.count("*").alias("n"))
