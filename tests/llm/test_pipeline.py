"""Test the corpus pipeline stage by stage. The documents, benchmark and email address are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from meterwash.llm.queries import BYTE_VOCABULARY
from meterwash.llm.tokens import Vocabulary
from tests.llm.support import (
    assert_columns_untouched,
    documents,
    reference_token_ids,
    make_edge_case_docs,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples


def make_data_dir(spark, tmp_path, docs, items) -> str:
    docs_df = documents(spark, docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.withColumn("lang", lit(None).cast("string")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    documents(spark, items, ("item_id", "text")).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(19)
    article = random_text(rng, 200)
    item = random_text(rng, 30)
    docs = make_edge_case_docs(5000) + [
        (1, f"Home | News | Sport\n{article}"),
        (2, f"{article} One more sentence."),
        (3, f"{random_text(rng, 100)} {item}"),
        (4, f"{random_text(rng, 100)} Write to someone@example.com."),
        (5, random_text(rng, 100).replace(" ", "$$$ ")),
    ]
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(docs_df) or stage(
            spark, docs_df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(
        spark, make_data_dir(spark, tmp_path, docs, [(1, item)])
    )

    retained_ids = [-3, -2, -1, -1, None, 1, 4]
    for input_df, doc_ids in zip(
        stage_inputs[1:],
        [
            [*retained_ids, 3, 2, -2, -2, None],
            [*retained_ids, 3],
            retained_ids,
            retained_ids,
        ],
    ):
        assert_same_rows(
            collect_tuples(input_df.filter("n_chars = length(text)").select("doc_id")),
            zip(doc_ids),
        )
        assert_columns_untouched(input_df, stage_inputs[0])
    texts = dict(collect_tuples(stage_inputs[-1].select("doc_id", "text")))
    assert texts[1] == article and "@" in texts[4] and "someone" not in texts[4]

    (token_ids,) = reference_token_ids(Vocabulary.load(BYTE_VOCABULARY), [texts[4]])
    assert collect_tuples(packed_df.filter("doc_id = 4").select("ids_crc32")) == [
        (zlib.crc32(np.array([*token_ids, 0], "<u4")),)
    ]
    assert_same_rows(
        collect_tuples(packed_df.filter("piece = 0").select("doc_id")),
        zip(retained_ids),
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, [], [])).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = make_data_dir(spark, tmp_path, enumerate("abcd"), [])
    output_dir = str(tmp_path / "output")
    executed_filters = []

    def make_filter_stage(condition: str):
        return lambda spark, docs_df, data_dir: executed_filters.append(
            condition
        ) or docs_df.filter(condition)

    first_filter = "doc_id > 0"
    failing_filter = "isnull(assert_true(doc_id < 3, 'stopped by the test'))"
    second_filter = "doc_id < 3"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage(first_filter)),
            ("second", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run_stages(spark, data_dir, output_dir)

    corpus_pipeline.STAGES[1] = ("second", make_filter_stage(second_filter))
    results = corpus_pipeline.run_stages(spark, data_dir, output_dir)
    assert executed_filters == [first_filter, failing_filter, second_filter]
    assert {name: docs_df.count() for name, docs_df in results.items()} == {
        "first": 3,
        "second": 2,
    }
