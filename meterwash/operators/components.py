"""Connected components for graphs with high-degree nodes and long paths."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    lit,
    lpad,
    substr,
    xxhash64,
)

from meterwash.operators.joins import join_skew_aware
from meterwash.sources.scratch import materialize, temporary_folder

_RANK_WIDTH = 16


def connected_components(
    edge_list_df: DataFrame, batches_at_once: int = 50
) -> DataFrame:
    """Return the ``component`` label of each ``node`` in an edge list with two string columns.

    A node that is its own component label may be omitted; :func:`relabel` handles that case.

    Uses randomized graph contraction. Each node is relabelled to the lowest-ranked node reachable
    within a task, with ranks rehashed on every iteration. That rank is at most its lowest neighbour's,
    so each iteration removes a constant fraction of the nodes, and even a path graph converges in
    O(log n) iterations (Boegeholz, Brand and Todor, In-database connected component analysis, 2020).
    Each task processes ``batches_at_once`` Arrow batches of edges at a time.
    """
    with temporary_folder(edge_list_df.sparkSession, "components") as temp_dir:
        edges_df = materialize(_normalize_edges(edge_list_df.toDF("a", "b")), temp_dir)
        update_history = []
        while not edges_df.isEmpty():
            updates_df = materialize(
                _compute_label_updates(edges_df, len(update_history), batches_at_once)
            )
            edges_df = materialize(
                _normalize_edges(
                    relabel(relabel(edges_df, "a", updates_df), "b", updates_df)
                ),
                temp_dir,
            )
            update_history.append(updates_df)

    # Later iterations are smaller, so composing the label updates in reverse order processes the least data.
    components_df = (
        update_history.pop()
        if update_history
        else edge_list_df.toDF("node", "component").limit(0)
    )
    for updates_df in reversed(update_history):
        later_only_df = components_df.join(updates_df, "node", "anti")
        components_df = materialize(
            relabel(updates_df, "component", components_df).unionByName(later_only_df)
        )
    return components_df


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label from the materialized ``components_df``, if it has one."""
    joined_df = join_skew_aware(
        df, components_df.select("node", "component").toDF(column, "_label"), [column]
    )
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _compute_label_updates(
    edges_df: DataFrame, seed: int, batches_at_once: int
) -> DataFrame:
    """Return the labels that change. Partial aggregation avoids sending all of a high-degree node's edges to one task."""

    # Nested so that it is pickled by value and the executors do not need this package.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_at_once)):
            endpoints = pa.chunked_array(
                [batch[column] for column in "ab" for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            edge_indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            parents = np.arange(len(nodes))
            while ((roots := parents[edge_indices])[0] != roots[1]).any():
                np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
            yield pa.record_batch({"node": nodes, "component": nodes.take(parents)})

    def add_rank_prefix(column: str) -> Column:
        return concat(
            lpad(F.hex(xxhash64(lit(seed), column)), _RANK_WIDTH, "0"), column
        ).alias(column)

    local_labels_df = edges_df.select(
        add_rank_prefix("a"), add_rank_prefix("b")
    ).mapInArrow(find_local_components, "node string, component string")
    updates_df = (
        local_labels_df.filter("node != component")
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    return updates_df.select(
        *(substr(name, lit(_RANK_WIDTH + 1)).alias(name) for name in updates_df.columns)
    )
