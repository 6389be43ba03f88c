"""Synthetic documents and helpers for the text operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from meterwash.llm.tokens import Vocabulary
from tests.support import physical_plan

Doc = tuple[int | None, str | None]

# Names of the operators' intermediate and output columns, used to test for collisions with input columns.
COLLIDING_COLUMNS = (
    "row row_hash words lines kept start length piece node digest serial names best score host verdict payload "
    "n_rows n_tokens tokenizer weight origin replaced _salt _right_doc_id"
).split()


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random synthetic words."""
    digits_to_letters = str.maketrans("0123456789", "abdeiklnor")
    words = [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


def make_edge_case_docs(n_long_doc_words: int = 60_000) -> list[Doc]:
    """Return documents with null, empty and very long texts, duplicate rows, and null, duplicate or extreme ids."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 70)
    null_id_text = random_text(rng, 80)
    return [
        (-7, None),
        (-6, ""),
        (-5, " \t\r\n\x0b\x0c"),
        (-4, "Über\xa0ÜBER 字字 😀\x00 \uffff"),
        (-3, random_text(rng, n_long_doc_words)),
        *[(-2, duplicate_text)] * 3,
        (-1, random_text(rng, 60)),
        (-1, random_text(rng, 65)),
        *[(None, null_id_text)] * 2,
        (None, None),
        (2**63 - 1, "x" * 20_000),
    ]


def documents(
    spark: SparkSession,
    docs: Iterable[Doc],
    column_names: tuple[str, str] = ("doc_id", "text"),
) -> DataFrame:
    """Create a multi-partition DataFrame of the documents, with all ``COLLIDING_COLUMNS`` added."""
    schema = pa.schema(zip(column_names, [pa.int64(), pa.utf8()]))
    table = pa.Table.from_pylist([dict(zip(column_names, doc)) for doc in docs], schema)
    return with_colliding_columns(spark.createDataFrame(table).repartition(3))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in COLLIDING_COLUMNS))


def assert_columns_untouched(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert {
        value
        for row in result_df.select(*COLLIDING_COLUMNS).distinct().collect()
        for value in row
    } <= {"theirs"}


def reference_token_ids(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token ids of each full text, encoded directly with the tokenizers library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", physical_plan(df)))
