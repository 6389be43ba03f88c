"""Test phrase search and benchmark overlap against brute force, using synthetic documents and benchmark items."""

import random
import re

import pyarrow as pa

from meterwash.llm import queries, queries_sql
from meterwash.llm.decontamination import (
    ContaminationRule,
    measure_contamination,
    decontaminate,
)
from meterwash.llm.phrase_index import PhraseIndex
from tests.llm.support import (
    assert_columns_untouched,
    documents,
    make_edge_case_docs,
    random_text,
    uses_python_udf,
)
from tests.support import assert_same_rows, connect_duckdb, collect_tuples


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlap(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    ngram_index = {}
    for item_id, item in items:
        for start in range(
            max(len(split_words(item)) - ngram_size + 1, bool(split_words(item)))
        ):
            ngram_index.setdefault(
                tuple(split_words(item)[start : start + ngram_size]), set()
            ).add(item_id)
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
    starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
    ends = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return (
        len(words),
        len(hit_positions),
        spans,
        sorted(map(str, matched_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark_df(spark, items):
    return documents(spark, items, ("item_id", "text"))


def test_overlap_matches_brute_force(spark, either_size):
    rng = random.Random(7)
    edge_cases = make_edge_case_docs()
    items = [(i, random_text(rng, i, vocabulary=4)) for i in range(3, 14)]
    items += [
        (2, "ÜBER\xa0über"),
        (20, "字字"),
        (21, None),
        (22, "..."),
        (None, edge_cases[8][1][:90]),
    ]
    items += [
        (3, edge_cases[5][1][:99].upper()),
        (23, edge_cases[4][1][-200:]),
        (24, edge_cases[10][1]),
        (24, edge_cases[10][1]),
    ]
    docs = (
        edge_cases
        + [(i, random_text(rng, i, vocabulary=4)) for i in range(80)]
        + [(80, "wa " * 300)]
    )

    index = PhraseIndex.build(documents(spark, docs))
    overlap_df = measure_contamination(
        index, make_benchmark_df(spark, items), ContaminationRule(window_words=5)
    )
    assert_same_rows(
        collect_tuples(overlap_df),
        [(doc_id, *reference_overlap(text, items, 5)) for doc_id, text in docs],
    )


def test_proximity_search_on_saved_index_matches_regex(spark, tmp_path):
    rng, slop = random.Random(8), 2
    docs = [(i, " ".join(rng.choices("abcde", k=30))) for i in range(40)]
    phrases = {
        "".join(rng.choices("abcde", k=size)) for size in (1, 2, 3, 4, 5) * 3
    } | {"aaa", "az"}
    expected = [
        (doc_id, list(phrase), start, start + match.end())
        for doc_id, text in docs
        for phrase in phrases
        for start in range(30)
        if (
            match := re.match(
                ".*?".join(phrase), text[::2][start : start + len(phrase) + slop]
            )
        )
    ]
    PhraseIndex.build(documents(spark, docs), str(tmp_path / "index"))
    phrases_df = spark.createDataFrame(
        [(None,), ([],), *((list(phrase),) for phrase in phrases)],
        "phrase array<string>",
    )
    matches_df = PhraseIndex.open(documents(spark, docs), str(tmp_path / "index")).find(
        phrases_df, slop
    )
    assert_same_rows(
        collect_tuples(matches_df.select("doc_id", "phrase", "start", "end")), expected
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(9)
    item = random_text(rng, 13)
    clean_docs = [
        (1, f"{random_text(rng, 248)} {item}"),
        (2, item.rsplit(" ", 1)[0]),
        (3, "its namesake goes"),
        *make_edge_case_docs(100),
    ]
    input_df = documents(
        spark,
        [*clean_docs, (3, item), *[(None, f"{random_text(rng, 247)} {item}")] * 2],
    )
    result_df = decontaminate(input_df, make_benchmark_df(spark, [(1, item)]))
    assert_same_rows(collect_tuples(result_df.select("doc_id", "text")), clean_docs)
    assert_columns_untouched(result_df, input_df)


def test_empty_inputs(spark):
    assert decontaminate(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    overlap_df = measure_contamination(
        PhraseIndex.build(documents(spark, [(1, "a b")])), make_benchmark_df(spark, [])
    )
    assert collect_tuples(overlap_df) == [(1, 2, 0, [], [], False)]


def test_matches_reference_sql_on_sample_data(spark, medium_dir):
    overlap_df = queries.benchmark_overlap(spark, medium_dir)
    expected = collect_tuples(
        pa.table(connect_duckdb(medium_dir).sql(queries_sql.BENCHMARK_OVERLAP))
    )
    assert not uses_python_udf(overlap_df) and any(
        contaminated for *_, contaminated in expected
    )
    assert_same_rows(collect_tuples(overlap_df), expected)
