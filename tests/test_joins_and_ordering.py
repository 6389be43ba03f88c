"""Tests for skew-aware joins, ranking and medians."""

import random
import statistics
from collections import Counter

from pyspark.sql.functions import desc, lit, repeat, spark_partition_id

from meterwash.operators import joins
from meterwash.operators.ordering import compute_exact_medians, with_rank
from meterwash.sources.locations import get_size_bytes
from meterwash.sources.scratch import materialize
from tests.support import assert_same_rows, collect_tuples


def test_skew_aware_join_preserves_rows_and_matches_null_keys(spark, either_size):
    keys = ["hot"] * 60 + [None] * 30 + ["unmatched"] * 20 + ["a", "b"]
    lookup = {"hot": 1, None: 2, "a": 3, "unused": 4}
    left_df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    right_df = materialize(
        spark.createDataFrame(list(lookup.items()), "key string, fact int")
    )

    expected = [(i, key, lookup.get(key)) for i, key in enumerate(keys)]
    assert_same_rows(
        collect_tuples(joins.join_skew_aware(left_df, right_df, ["key"])), expected
    )
    assert_same_rows(
        collect_tuples(joins.join_skew_aware(left_df, right_df, ["key"], "inner")),
        [row for row in expected if row[2]],
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    left_df = spark.range(0, 1200, numPartitions=24).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key"
    )
    joined_df = joins.join_skew_aware(
        left_df, materialize(left_df.distinct().withColumn("fact", lit(1))), ["key"]
    )
    rows_per_task = Counter(
        task
        for key, _, task in collect_tuples(
            joined_df.withColumn("task", spark_partition_id())
        )
        if key == 0
    )
    assert rows_per_task.total() == left_df.filter("key = 0").count()
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_broadcast_decision_uses_measured_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    compressible_df = spark.range(0, 1000, numPartitions=1).select(
        lit("x" * 100).alias("text")
    )
    assert not joins.can_broadcast(materialize(compressible_df))
    assert joins.can_broadcast(materialize(compressible_df.limit(10)))
    assert joins.can_broadcast(spark.createDataFrame([("x",)], "text string"))


def test_small_file_is_not_broadcast_when_uncompressed_size_exceeds_threshold(spark):
    df = materialize(
        spark.range(0, 5000, numPartitions=1).select(
            repeat(lit("x"), 30_000).alias("text")
        )
    )
    assert get_size_bytes(df) < 1 << 20
    assert not joins.can_broadcast(df)


def test_large_file_is_rejected_for_broadcast_without_being_read(spark, tmp_path):
    with (tmp_path / "made-up-and-unreadable.parquet").open("wb") as file:
        file.truncate(joins.BROADCAST_BYTES + 1)
    assert not joins.can_broadcast(
        spark.read.schema("text string").parquet(str(tmp_path))
    )


def test_ranks_are_consecutive_across_partitions(spark, either_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), rng.randrange(20), i)
        for i in range(500)
    ]
    df = spark.createDataFrame(rows, "group string, score int, id int")

    expected = []
    for group in ("hot", "cold", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        expected += [(*row, rank) for rank, row in enumerate(group_rows, 1)]
    assert_same_rows(
        collect_tuples(with_rank(df, "rank", [desc("score"), "id"], ["group"])),
        expected,
    )


def test_medians_are_exact(spark, either_size):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(-9, 9)) for _ in range(size)]
        for size in range(1, 40)
    }
    groups[None] = [rng.random() for _ in range(1000)]
    counts = [
        (group, value, n)
        for group, values in groups.items()
        for value, n in Counter([*values, None]).items()
    ]
    df = spark.createDataFrame(
        [*counts, (0, 1.7e308, 1), (0, 1.5e308, 1)], "group int, value double, n bigint"
    )

    expected = [
        (0, 1.6e308),
        *((group, statistics.median(values)) for group, values in groups.items()),
    ]
    assert_same_rows(
        collect_tuples(compute_exact_medians(df, ["group"], "value", "n")), expected
    )
