"""Many-to-one joins with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from meterwash.functions.text import all_of
from meterwash.sources.locations import count_input_files, get_size_bytes
from meterwash.sources.scratch import materialize

# Broadcast threshold. Table size is estimated as its JSON size plus the hash table overhead per row.
BROADCAST_BYTES = 64 << 20
_ENTRY_OVERHEAD_BYTES = 48

# A key with more rows than this is salted, with one salt bucket per this many rows.
ROWS_PER_SALT = 100_000
MAX_SALTS = 10_000
# The hot key list is broadcast, so it is capped to the most frequent keys. The rest are joined unsalted.
MAX_HOT_KEYS = 100_000

_measured_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized or in-memory DataFrame is small enough to broadcast.

    File-backed data over the threshold is rejected without a scan. Anything else is measured once and
    the result cached, because compressed size can greatly understate the actual size.
    """
    if get_size_bytes(df) > BROADCAST_BYTES and count_input_files(df):
        return False
    if df not in _measured_size_cache:
        size_bytes = F.sum(octet_length(to_json(struct("*"))) + _ENTRY_OVERHEAD_BYTES)
        _measured_size_cache[df] = df.agg(size_bytes).collect()[0][0] or 0
    return _measured_size_cache[df] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`can_broadcast` allows it; otherwise return the DataFrame unchanged."""
    return broadcast(df) if can_broadcast(df) else df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on same-named key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        [col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()]
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def semi_join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Null-safe semi-join ``rows`` to the materialized ``lookup_df``, which may contain duplicate keys."""
    lookup_df = lookup_df.select(*keys)
    return join_null_safe(
        rows,
        broadcast(lookup_df) if can_broadcast(lookup_df) else lookup_df.distinct(),
        keys,
        "semi",
    )


def join_skew_aware(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with null-safe equality, handling skewed join keys.

    ``lookup_df`` must have at most one row per key, and should be materialized, as its size is measured
    first. It is broadcast if small enough; otherwise the join uses :func:`join_salted`.
    """
    if can_broadcast(lookup_df):
        return join_null_safe(rows, broadcast(lookup_df), keys, how)
    return join_salted(rows, lookup_df, keys, how, row_counts)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``rows`` and replicates their lookup rows for each salt.

    Spark's AQE skew join optimization is not reliable here, because it skips joins where one side
    comes directly from an aggregation.

    ``row_counts`` lists the hot keys of ``rows`` with their ``n_rows``. Passing it avoids an extra
    scan of ``rows`` to find them.
    """
    if row_counts is None:
        row_counts = rows.groupBy(*keys).agg(count("*").alias("n_rows"))
    top_keys_df = (
        row_counts.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"))
        .limit(MAX_HOT_KEYS)
    )
    n_salts = least(ceil(col("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    hot_keys_df = broadcast(
        materialize(top_keys_df.select(*keys, n_salts.alias("_salts")))
    )

    # Derive the salt from the input partition ID so that it is deterministic across task retries.
    salt_count = coalesce("_salts", lit(1))
    salted_df = join_null_safe(rows, hot_keys_df, keys, "left").withColumn(
        "_salt", spark_partition_id() % salt_count
    )
    replicated_df = join_null_safe(lookup_df, hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return join_null_safe(
        salted_df.drop("_salts"), replicated_df.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")
