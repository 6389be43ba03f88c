"""Near-duplicate document detection using fast similarity sketches, LSH banding and exact verification.

1. Every text is sketched. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes whose sketches match in a band share a *bucket*. Other nodes need no comparison.
3. Each node is compared with one *hub*, the most central node that it shares a bucket with. This
   resolves a cluster of duplicates of any size in one comparison per member.
4. Buckets that still contain unconnected nodes are searched exactly, in blocks of bounded size.
5. Connected components are computed over the verified edges.

Candidate pairs are never materialized, buckets are never truncated, and every edge is verified on the
full shingle sets.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from meterwash.llm.frames import ROW_KEY, pack_row, unpack_row, row_hash
from meterwash.llm.shingles import SimilarityConfig
from meterwash.llm.verification import SimilarityVerifier
from meterwash.llm.workers import Batches, to_list_array, map_batches, slice_batches
from meterwash.operators.components import connected_components
from meterwash.operators.joins import join_skew_aware, join_salted
from meterwash.sources.scratch import materialize, create_scratch_folder, work_scope

# Number of shingles per block of texts compared together. A task holds at most two blocks.
BLOCK_SHINGLES = 200_000


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals
    the row's own id. ``block_shingles`` limits memory use per task and does not affect the result.

    A text that is null or has no words has no shingles and matches nothing. Rows are matched on text
    alone, so duplicate rows get the same result, and rows that share an id each get their own.
    Null ids sort last: ``component_id`` is null only if the group has no non-null id.
    """
    component_id = col("keeper.doc_id")
    is_representative = component_id.eqNullSafe(col("doc_id"))
    grouped_df = _with_representatives(docs, config, block_shingles)
    return grouped_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group of :func:`find_near_duplicate_groups`.

    Ties on id are broken by hash, and rows with the same id and text are deduplicated to one.
    """
    is_representative = col("keeper.row_hash") == col("row_hash")
    scratch_path = create_scratch_folder(docs.sparkSession, "duplicates")
    with work_scope(docs.sparkSession):
        key_stats = _with_representatives(docs, config, block_shingles).groupBy(
            *ROW_KEY
        )
        key_stats = key_stats.agg(
            bool_and(is_representative).alias("stays"), count("*").alias("n_rows")
        )
        duplicate_keys = materialize(
            key_stats.filter(~col("stays") | (col("n_rows") > 1)), scratch_path
        )

    packed_df = pack_row(docs, col("doc_id").cast("bigint"), row_hash())
    deduplicated_df = join_skew_aware(
        packed_df, duplicate_keys.select(*ROW_KEY), ROW_KEY, "anti", duplicate_keys
    ).select("row")
    repeated_representatives = duplicate_keys.filter("stays")
    if not repeated_representatives.isEmpty():
        exact_duplicates = join_skew_aware(
            packed_df,
            repeated_representatives.select(*ROW_KEY),
            ROW_KEY,
            "semi",
            duplicate_keys,
        )
        one_row_per_key = exact_duplicates.groupBy(*ROW_KEY).agg(
            min_by("row", xxhash64(to_json("row"))).alias("row")
        )
        deduplicated_df = deduplicated_df.union(one_row_per_key.select("row"))
    return unpack_row(deduplicated_df)


def _with_representatives(
    docs: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's key and ``n_shingles``, with the key of its group's representative row as ``keeper``."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), row_hash(), text_bytes)
    sketches = _compute_sketches(texts, config)
    nodes = _build_nodes(sketches)
    members = _bucket_members(nodes)

    verifier = SimilarityVerifier(
        _fetch_member_texts(nodes, members, texts), config, block_shingles
    )
    hub_edges = verifier.links(_build_hub_groups(members))
    remaining_edges = verifier.links(
        verifier.without_loners(_build_unresolved_groups(members, hub_edges))
    )

    representatives = _select_representatives(nodes, hub_edges.union(remaining_edges))
    non_empty_df = join_salted(
        sketches.filter("n_shingles > 0"), representatives, ["digest"], row_counts=nodes
    )
    combined_df = non_empty_df.unionByName(
        sketches.filter("n_shingles = 0"), allowMissingColumns=True
    )
    return combined_df.select(
        *ROW_KEY, "n_shingles", coalesce("keeper", _row_sort_key()).alias("keeper")
    )


def _row_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, the size and 128-bit ``digest`` of its shingle set, and its LSH ``buckets``."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            shingle_sets = [config.hashes(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [xxh3_128_digest(hashes) for hashes in shingle_sets],
                    "buckets": to_list_array(
                        [config.buckets(hashes) for hashes in shingle_sets]
                    ),
                }
            )

    schema = "doc_id bigint, row_hash bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return materialize(map_batches(texts, sketch_batches, schema))


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, with its ``first`` row key and ``n_rows``."""
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    first_key = F.min(_row_sort_key()).alias("first")
    n_rows = count("*").alias("n_rows")
    nodes = by_digest.agg(first_key, n_rows, first("buckets").alias("buckets"))
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and shared ``bucket``. ``reach``, the node's centrality, sums those buckets' sizes."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    members = join_salted(
        node_buckets, shared_buckets, ["bucket"], "inner", shared_buckets
    )
    return materialize(
        members.withColumn(
            "reach", F.sum("n_rows").over(Window.partitionBy("node"))
        ).drop("n_rows")
    )


def _fetch_member_texts(
    nodes: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``text`` of the first row of each ``node`` that shares a bucket."""
    node_keys = nodes.select("node", "first.doc_id", "first.row_hash", "n_rows")
    member_keys = materialize(node_keys.drop("n_rows").join(members, "node", "semi"))
    return materialize(
        join_skew_aware(texts, member_keys, ROW_KEY, "inner", node_keys)
        .select("node", "text")
        .distinct()
    )


def _build_hub_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group per hub, in which only the hub probes the nodes assigned to it."""
    hubs = members.groupBy("bucket").agg(
        F.max(struct("reach", "node", "n_shingles")).alias("hub")
    )
    candidate_hubs = join_salted(members, hubs, ["bucket"], "inner")
    assignments = candidate_hubs.groupBy("node", "n_shingles").agg(
        F.max("hub").alias("hub")
    )
    endpoints = inline(
        array(struct("node", "n_shingles"), struct("hub.node", "hub.n_shingles"))
    )
    group_members = (
        assignments.filter("node != hub.node")
        .select(col("hub.node").alias("group"), endpoints)
        .distinct()
    )
    return materialize(
        group_members.withColumns(
            {"label": col("node"), "probes": col("node") == col("group")}
        )
    )


def _build_unresolved_groups(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Group the members of buckets left unconnected by the hub pass, by the label of each bucket's most central node.

    A node's label is the hub it has an edge to, or otherwise its own id. The many buckets of one cluster
    therefore merge into a single group, in which only nodes with a different label probe.
    """
    labelled_members = (
        members.join(hub_edges, "node", "left")
        .withColumn("label", coalesce("probe", "node"))
        .drop("probe")
    )
    labelled_members = materialize(labelled_members)
    buckets = labelled_members.groupBy("bucket").agg(
        max_by("label", struct("reach", "node")).alias("group"),
        (F.min("label") != F.max("label")).alias("is_open"),
        count("*").alias("n_rows"),
    )
    buckets = materialize(buckets)
    group_members = join_salted(
        labelled_members, buckets.filter("is_open"), ["bucket"], "inner", buckets
    )
    group_members = group_members.select(
        "group", "node", "n_shingles", "label"
    ).distinct()
    return materialize(group_members.withColumn("probes", col("label") != col("group")))


def _select_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-row component to the component's smallest row key, as ``keeper``."""
    components = connected_components(
        edges.select(*(col(endpoint).cast("string") for endpoint in edges.columns))
    )
    components = components.select(
        *(col(name).cast("bigint") for name in ("node", "component"))
    )
    node_components = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    node_components = materialize(
        node_components.select("digest", "component", "first", "n_rows")
    )
    representatives = node_components.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("n_rows")
    )
    representatives = materialize(representatives.filter("n_rows > 1"))
    digests = node_components.select("digest", "component")
    return join_salted(
        digests, representatives, ["component"], "inner", representatives
    ).select("digest", "keeper")
