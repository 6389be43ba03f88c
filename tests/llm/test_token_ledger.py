"""Test incrementally maintained token totals against a full recount, using synthetic documents and changes."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit

from meterwash.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from meterwash.llm.token_ledger import TokenLedger, count_tokens
from meterwash.llm.tokens import Vocabulary
from meterwash.sources.batched import BatchedTable
from tests.llm.support import documents, reference_token_ids, make_edge_case_docs
from tests.support import assert_same_rows, collect_tuples


def make_counts_df(spark, counts):
    schema = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
    return spark.createDataFrame(counts, schema).withColumn("weight", lit("theirs"))


def reference_totals(counts: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for _, *group_key, n_tokens, n_bytes in counts:
        groups[tuple(group_key)].append((1, n_tokens, n_bytes))
    return [(*group_key, *map(sum, zip(*rows))) for group_key, rows in groups.items()]


def test_counts_match_tokenizers_library(spark):
    docs = make_edge_case_docs()
    vocabularies = [
        Vocabulary.load(name) for name in (BYTE_VOCABULARY, WORD_VOCABULARY)
    ]
    docs_df = documents(spark, docs).withColumns(
        {"source": lit("web"), "lang": lit(None)}
    )
    expected = [
        (
            doc_id,
            "web",
            None,
            vocabulary.version,
            len(token_ids),
            len((text or "").encode()),
        )
        for vocabulary in vocabularies
        for (doc_id, text), token_ids in zip(
            docs, reference_token_ids(vocabulary, [text for _, text in docs])
        )
    ]
    assert_same_rows(collect_tuples(count_tokens(docs_df, vocabularies)), expected)
    assert count_tokens(docs_df.limit(0), vocabularies).isEmpty()


@pytest.mark.parametrize("compact_every", [2, 50])
def test_totals_match_full_recount_after_each_batch(spark, tmp_path, compact_every):
    rng = random.Random(18)
    ledger = TokenLedger(spark, str(tmp_path), compact_every)
    snapshots = [[]]
    doc_ids = [None, *range(25)]
    for batch_id in range(1, 4):
        column_values = (
            doc_ids,
            ["a", "b", None],
            ["en", None],
            ["v1", "v2"],
            range(4),
            range(2),
        )
        counts = [tuple(map(rng.choice, column_values)) for _ in range(40)]
        counts += counts[:3]
        deleted_ids = [*rng.choices(doc_ids, k=6), None, 99]
        assert ledger.commit(
            batch_id,
            make_counts_df(spark, counts),
            documents(spark, ((doc_id, "") for doc_id in deleted_ids)),
        )

        changed_keys = {(row[0], row[3]) for row in counts} | set(
            product(deleted_ids, ["v1", "v2"])
        )
        unchanged_rows = [
            row
            for row in snapshots[-1]
            if row[0] is None or (row[0], row[3]) not in changed_keys
        ]
        snapshots.append(unchanged_rows + counts)
    for batch_id, snapshot in enumerate(snapshots):
        assert_same_rows(
            collect_tuples(ledger.totals(as_of=batch_id)), reference_totals(snapshot)
        )

    grand_totals_df = (
        ledger.rollup()
        .filter("all_sources AND all_langs")
        .drop("all_sources", "all_langs")
    )
    assert_same_rows(
        collect_tuples(grand_totals_df),
        reference_totals([(None, None, None, *row[3:]) for row in snapshots[-1]]),
    )


def test_batch_is_applied_exactly_once_despite_failures_and_retries(
    spark, tmp_path, stop_before
):
    ledger = TokenLedger(spark, str(tmp_path))
    first_batch_df = make_counts_df(
        spark, [(1, "a", "en", "v1", 10, 40), (2, "b", "en", "v1", 5, 20)]
    )
    for table_name in ("journal", "totals"):
        stop_before(table_name, 3)
        with pytest.raises(InterruptedError):
            ledger.commit(3, first_batch_df)
        assert collect_tuples(ledger.totals()) == []

    assert TokenLedger(spark, str(tmp_path)).commit(
        5, deleted=documents(spark, [(2, "")])
    )
    assert ledger.commit(6, make_counts_df(spark, []), documents(spark, []))
    assert not ledger.commit(3, first_batch_df)
    assert collect_tuples(ledger.totals()) == [("a", "en", "v1", 1, 10, 40)]
    with pytest.raises(ValueError, match="Batch 4 is new"):
        ledger.commit(4, first_batch_df)


def test_compacted_journal_contains_only_current_counts(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), compact_every=2)
    for batch_id, n_tokens in ((1, 10), (2, 12), (2, 12)):
        ledger.commit(
            batch_id, make_counts_df(spark, [(1, "a", "en", "v1", n_tokens, 40)])
        )
    journal_df = BatchedTable(spark, str(tmp_path / "journal")).read()
    assert collect_tuples(journal_df) == [(1, "a", "en", "v1", 12, 40, 1)]
    assert collect_tuples(ledger.totals(as_of=1)) == [("a", "en", "v1", 1, 10, 40)]
