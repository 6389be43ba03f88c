"""Test similarity sketches and near-duplicate groups against brute force, using synthetic documents."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterwash.llm import queries, queries_sql
from meterwash.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from meterwash.llm.shingles import SimilarityConfig, fast_sketch
from meterwash.llm.verification import SimilarityVerifier
from tests.llm.support import (
    Doc,
    assert_columns_untouched,
    documents,
    make_edge_case_docs,
    random_text,
)
from tests.support import assert_same_rows, connect_duckdb, collect_tuples


def reference_groups(docs: list[Doc], shingle_size: int) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for _, text in docs]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    groups = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if n_common and 100 * n_common >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    result = []
    for (doc_id, _), shingles, doc_group in zip(docs, shingle_sets, groups):
        member_ids = [
            other_id
            for (other_id, _), group in zip(docs, groups)
            if group == doc_group and other_id is not None
        ]
        result.append(
            (
                doc_id,
                len(shingles),
                min(member_ids, default=None),
                min(member_ids, default=None) == doc_id,
            )
        )
    return result


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("n_elements", [5, 50, 5000])
def test_sketches_fill_all_bins_with_variance_comparable_to_minhash(n_elements):
    rng = np.random.default_rng(10)
    sketch_size = 200
    estimates = []
    for _ in range(300):
        union = rng.integers(0, 2**64, n_elements, np.uint64)
        union_sketch = fast_sketch(union, sketch_size)
        subset_sketch = fast_sketch(union[: n_elements * 4 // 5], sketch_size)
        assert (subset_sketch >> 48 < 2 * sketch_size).all()
        estimates.append((union_sketch == subset_sketch).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.006)
    assert np.var(estimates) < 1.25 * 0.8 * 0.2 / sketch_size


def test_union_sketch_is_elementwise_min_of_subset_sketches():
    elements = np.random.default_rng(11).integers(0, 2**64, 300, np.uint64)
    subset_sketches = [
        fast_sketch(subset, 64) for subset in np.split(elements, [1, 4, 40])
    ]
    assert (np.min(subset_sketches, axis=0) == fast_sketch(elements, 64)).all()


def test_probe_links_only_texts_in_block_meeting_similarity_threshold():
    rng = random.Random(21)
    similarity = SimilarityConfig(shingle_words=1)
    for _ in range(500):
        word_sets = [
            {*rng.sample("abcdefghij", rng.choice([1, 5, 8, 9, 10]))}
            for _ in range(rng.randint(1, 9))
        ]
        texts, indices = [" ".join(words).encode() for words in word_sets], np.arange(
            len(word_sets)
        )
        expected = [
            (0, i)
            for i in indices[1:]
            if 5 * len(word_sets[0] & word_sets[i])
            >= 4 * len(word_sets[0] | word_sets[i])
        ]
        assert (
            list(similarity.links(texts, labels=indices, probes=indices == 0))
            == expected
        )


def test_groups_match_brute_force_for_clusters_chains_and_oversized_buckets(
    spark, as_if_large
):
    rng = random.Random(12)
    base_text = random_text(rng, 100)
    omitted_base_text = random_text(rng, 100)
    shared_prefix = random_text(rng, 60)
    chain_words = random_text(rng, 400).split()
    texts = (
        [base_text] * 30
        + [base_text.upper()]
        + [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(80)]
    )
    texts += [
        apply_random_edits(rng, omitted_base_text, rng.randint(1, 3)) for _ in range(50)
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(4, 30))}" for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 93]) for start in range(0, 300, 10)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "a b",
        "A\tb",
        "a b c",
        "é",
        "É",
    ]
    rng.shuffle(texts)
    docs = make_edge_case_docs() + list(enumerate(texts)) + [(None, base_text)]

    groups_df = find_near_duplicate_groups(
        documents(spark, docs), SimilarityConfig(shingle_words=4), block_shingles=1500
    )
    assert_same_rows(collect_tuples(groups_df), reference_groups(docs, 4))


def test_oversized_bucket_is_pruned_to_nodes_with_possible_matches(spark):
    shared_prefix = " ".join(map(str, range(80)))
    unique_word_counts = [10, 10, 11, 30, 60]
    texts = [
        (node, " ".join([shared_prefix, *(f"{node}-{i}" for i in range(n))]))
        for node, n in enumerate(unique_word_counts)
    ]
    texts = spark.createDataFrame(
        [(node, text.encode()) for node, text in texts], "node bigint, text binary"
    )
    members = [
        (0, node, 80 + n, node, True) for node, n in enumerate(unique_word_counts)
    ]
    members = spark.createDataFrame(
        members, ["group", "node", "n_shingles", "label", "probes"]
    )
    pruned_df = SimilarityVerifier(
        texts, SimilarityConfig(shingle_words=1), block_shingles=100
    ).without_loners(members)
    assert sorted(collect_tuples(pruned_df.select("node"))) == [(0,), (1,)]


def test_keeps_one_row_per_group(spark):
    rng = random.Random(13)
    edge_cases = make_edge_case_docs()
    duplicates = [
        (5, apply_random_edits(rng, edge_cases[4][1], 300)),
        (6, edge_cases[5][1]),
        (None, edge_cases[8][1]),
    ]
    input_df = documents(spark, edge_cases + duplicates)
    result_df = drop_near_duplicates(input_df)
    assert_same_rows(
        collect_tuples(result_df.select("doc_id", "text")), set(edge_cases)
    )
    assert_columns_untouched(result_df, input_df)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, medium_dir):
    expected = collect_tuples(
        pa.table(connect_duckdb(medium_dir).sql(queries_sql.NEAR_DUPLICATES))
    )
    assert_same_rows(
        collect_tuples(queries.near_duplicates(spark, medium_dir)), expected
    )
