"""Test line-level rules and document quality metrics. The texts are synthetic, and many are deliberately low quality."""

import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from meterwash.llm import queries
from meterwash.llm.line_quality import LINE_RULES, assess_quality, filter_by_quality
from tests.llm.support import (
    assert_columns_untouched,
    documents,
    make_edge_case_docs,
    uses_python_udf,
)
from tests.support import assert_same_rows, collect_dicts, physical_plan, collect_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINE_CASES = {
    "Home | News | World sport | Contact": "navigation",
    "Shop › Garden tools › Spades.": "navigation",
    "« Read more...": "navigation",
    "© 2024 Example Ltd.": "boilerplate",
    "This site USES COOKIES.": "boilerplate",
    "a heading without an end": "punctuation",
    "see example.com": "punctuation",
    "BUY!! NOW!! while stocks last.": "punctuation",
    "A plain sentence.": None,
    'She said: "Is it true?!"': None,
    "One sentence ends. Another is cut sh": None,
    "The steps are these:\r": None,
    "これは文です。": None,
    "In the shell, a | b sends the output of one program to another.": None,
    "A long paragraph may well discuss a privacy policy"
    + ", and go on" * 20
    + ".": None,
    " \t": None,
}


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(6)
    fragments = [
        "a ",
        "b ",
        "A ",
        "c.\n",
        "\n",
        "\r\n",
        "#<",
        "é😀\t",
        "\xa0",
        "\x0b",
        "\x1c",
        "\u2028",
    ]
    docs = make_edge_case_docs(200_000) + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ]
    metrics_df = assess_quality(documents(spark, docs)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        collect_tuples(metrics_df),
        [(doc_id, *reference_metrics(text)) for doc_id, text in docs],
    )


def test_lines_are_flagged_by_expected_rule(spark):
    for row in collect_dicts(assess_quality(documents(spark, enumerate(LINE_CASES)))):
        expected_rule = LINE_CASES[row["text"]]
        assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == [
            expected_rule
        ] * bool(expected_rule), row["text"]
        assert row["clean_text"] == ("" if expected_rule else row["text"])


def test_filter_cleans_documents_and_rejects_only_beyond_thresholds(spark):
    sixty_words = " ".join(f"{i:04}." for i in range(60))
    docs = [
        (1, f"{sixty_words}\n\n{'x' * 200}"),
        (2, f"{sixty_words}\n\n{'x' * 201}"),
        (3, sixty_words[: 50 * 6]),
        (4, sixty_words[: 49 * 6]),
        (5, f"{sixty_words} {sixty_words[: 20 * 6]}"),
        (6, f"{sixty_words} {sixty_words[: 21 * 6]}"),
        (7, None),
        *[(None, sixty_words)] * 2,
    ]
    input_df = documents(spark, docs)
    result_df = filter_by_quality(input_df)
    assert_same_rows(
        collect_tuples(result_df.select("doc_id", "text")),
        [(1, f"{sixty_words}\n"), docs[2], docs[4], *docs[-2:]],
    )
    assert_columns_untouched(result_df, input_df)
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_results_match_sample_labels_without_shuffle(spark, medium_dir):
    quality_df = queries.line_quality(spark, medium_dir)
    assert not uses_python_udf(quality_df) and "Exchange" not in physical_plan(
        quality_df
    )
    labelled_df = quality_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    matches_label = col("kept") == ((col("quality") == 1) & ~col("base_failed"))
    assert labelled_df.agg(avg(matches_label.cast("int"))).first()[0] > 0.99
