"""Exact shingle-set similarity verification within groups of any size, without materializing candidate pairs.

The input is a materialized table of group *members*. Each row has a ``group``, a ``node`` with its
``n_shingles``, a component ``label`` shared by nodes already known to be connected, and a ``probes`` flag.
The flag marks probe nodes, which must be compared with every other node in their group.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterwash.llm.shingles import SimilarityConfig
from meterwash.llm.workers import (
    Batches,
    to_list_array,
    map_batches,
    release_memory,
    ship_package,
    slice_batches,
)
from meterwash.operators.joins import join_skew_aware, join_salted
from meterwash.sources.scratch import materialize

_LARGE_TILE_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilarityVerifier:
    """Compares nodes in blocks of about ``block_shingles``, using a materialized ``node`` to UTF-8 ``text`` table."""

    texts: DataFrame
    similarity: SimilarityConfig
    block_shingles: int

    def links(self, members_df: DataFrame) -> DataFrame:
        """Return enough (``probe``, ``node``) edges to connect all nodes found to be similar.

        Within each group, probe and non-probe nodes are hash-partitioned into separate blocks. A *tile*
        pairs a probe block with one other block and is processed by a single task.
        """
        ship_package(members_df.sparkSession)
        similarity = self.similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            labels, is_probe, nodes = (
                tile[name].to_numpy() for name in ("label", "probes", "node")
            )
            index_pairs = np.array(
                list(similarity.links(tile["text"].to_pylist(), labels, is_probe)),
                np.int64,
            )
            if tile.nbytes > _LARGE_TILE_BYTES:
                release_memory()
            return pa.table(
                list(nodes[index_pairs.reshape(-1, 2).T]), names=["probe", "node"]
            )

        tiles = self._tiles(members_df).groupBy("group", "low", "high")
        return materialize(
            tiles.applyInArrow(compare_tile, "probe bigint, node bigint")
        )

    def without_loners(self, members_df: DataFrame) -> DataFrame:
        """Prune nodes that provably cannot gain a new edge in their group. Only multi-block groups are pruned.

        The similarity upper bound assumes a match that contains all of the node's shingles that occur under
        another label and is as small as the group's smallest set. Computing it is linear in the text size. It
        eliminates large groups that only share a passage, and drops outliers from near-duplicate clusters.
        """
        large_groups_df = members_df.groupBy("group").agg(
            F.sum("n_shingles").alias("size"),
            F.min("n_shingles").alias("smallest"),
            count("*").alias("n_rows"),
        )
        large_groups_df = materialize(
            large_groups_df.filter(col("size") > self.block_shingles)
        )
        if large_groups_df.isEmpty():
            return members_df
        sets_df = self._hashed_sets(
            join_skew_aware(
                members_df, large_groups_df, ["group"], "inner", large_groups_df
            )
        )
        shingles_df = sets_df.withColumn("shingle", explode("shingles")).drop(
            "shingles"
        )
        shared_df = shingles_df.groupBy("group", "shingle").agg(
            (F.min("label") != F.max("label")).alias("is_shared"),
            count("*").alias("n_rows"),
        )
        shared_df = materialize(shared_df.filter("is_shared"))
        overlap = join_skew_aware(shingles_df, shared_df, ["group", "shingle"]).groupBy(
            "group", "node", "n_shingles", "smallest"
        )
        overlap = overlap.agg(count("is_shared").alias("n_shared"))
        min_union_size = col("n_shingles") + greatest(
            col("smallest") - col("n_shared"), lit(0)
        )
        below_threshold_df = overlap.filter(
            100 * col("n_shared") < self.similarity.min_percent * min_union_size
        )
        return materialize(
            members_df.join(below_threshold_df, ["group", "node"], "anti")
        )

    def _tiles(self, members_df: DataFrame) -> DataFrame:
        """Replicate each member and its text to every tile of its block. Tiles are keyed by blocks ``low`` and ``high``."""

        def count_blocks(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, col("n_shingles")).otherwise(0))
                / self.block_shingles
            )

        is_probe, n_probe_blocks, n_other_blocks, block = map(
            col, ("probes", "n_probing", "n_others", "block")
        )
        sizes_df = members_df.groupBy("group").agg(
            count_blocks(is_probe).alias("n_probing"),
            count_blocks(~is_probe).alias("n_others"),
            count("*").alias("n_rows"),
        )
        sizes_df = materialize(
            sizes_df.filter((n_probe_blocks > 0) & (col("n_rows") > 1))
        )
        node_hash = xxhash64("node")
        blocks_df = join_salted(
            members_df, sizes_df, ["group"], "inner", sizes_df
        ).withColumn(
            "block",
            when(is_probe, pmod(node_hash, n_probe_blocks)).otherwise(
                n_probe_blocks + pmod(node_hash, n_other_blocks)
            ),
        )
        # If a group has only one block, pair it with an empty block so it is still compared with itself.
        n_partners = when(
            is_probe, greatest(n_probe_blocks + n_other_blocks, lit(2))
        ).otherwise(n_probe_blocks)
        return (
            blocks_df.join(self.texts, "node")
            .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
            .filter(block != col("partner"))
            .withColumns(
                {"low": least(block, "partner"), "high": greatest(block, "partner")}
            )
            .select("group", "low", "high", "node", "label", "probes", "text")
        )

    def _hashed_sets(self, members_df: DataFrame) -> DataFrame:
        """Materialize the members with a ``shingles`` column containing their shingle hashes."""
        similarity = self.similarity
        bigint_cols = ("node", "group", "label", "n_shingles", "smallest")

        def hash_shingles(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                shingle_sets = [
                    similarity.hashes(text).view(np.int64)
                    for text in batch["text"].to_pylist()
                ]
                yield batch.drop_columns("text").append_column(
                    "shingles", to_list_array(shingle_sets)
                )

        schema = (
            "".join(f"{name} bigint, " for name in bigint_cols)
            + "shingles array<bigint>"
        )
        return materialize(
            map_batches(
                members_df.select(*bigint_cols).join(self.texts, "node"),
                hash_shingles,
                schema,
            )
        )
